"""Small test tables. All cards, merchants, banks and malformed values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from spendprint.sources.warehouse import (
    PAYMENT_SCHEMA,
    PROFILE_SCHEMA,
    SCORE_LOG_SCHEMA,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NODE_FIELDS = (
    "node_id int, feature string, threshold double, left_id int, right_id int, leaf_value double, "
    "cover bigint, gain double"
)


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, ddl.split(","))
        ]
    )


FEATURES = arrow_schema(PROFILE_SCHEMA).names[2:]
MODEL_INPUTS = [
    name for name in FEATURES if name not in ("mcc_7311_share", "recurring_share")
]


def table(ddl: str, rows: Sequence[tuple]) -> pa.Table:
    schema = arrow_schema(ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(directory: Path, tables: Mapping[str, pa.Table]) -> str:
    directory.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def read(directory: str | Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(directory, f"{name}.parquet"))


def make_payment(
    card, timestamp, amount=100, mcc="5411", merchant="m1", recurring=False, posted=None
) -> tuple:
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    posted = date.fromisoformat(posted) if isinstance(posted, str) else posted
    return (
        card,
        timestamp,
        amount,
        mcc,
        merchant,
        "pos",
        "Kazakhstan",
        False,
        recurring,
        "Bank A",
        posted,
        None,
    )


def payments(rows: Sequence[tuple]) -> pa.Table:
    return table(f"{PAYMENT_SCHEMA}, memo string", rows)


def edge_case_payments(size: int, seed: int) -> pa.Table:
    """Generate skewed payments, with a third of the rows on one card and many in the daylight saving gap."""
    rng = np.random.default_rng(seed)

    def random_choice(*values):
        return values[rng.integers(len(values))]

    def random_timestamp():
        uniform_ts = datetime(2024, 1, 1) + timedelta(
            microseconds=int(rng.integers(120 * 86_400 * 10**6))
        )
        dst_transition_ts = datetime(2024, 3, 10, 1) + timedelta(
            milliseconds=int(rng.integers(3 * 3_600_000))
        )
        half_hour_ts = datetime(2024, 2, 29, 22) + timedelta(
            minutes=30 * int(rng.integers(8))
        )
        return random_choice(
            *[uniform_ts] * 12, *[dst_transition_ts] * 8, *[half_hour_ts] * 3, None
        )

    rows = []
    for _ in range(size):
        regular_card = f"card-{seed * 15 + rng.integers(20)}"
        rows.append(
            (
                random_choice(
                    *["pooled"] * 10,
                    *[regular_card] * 15,
                    None,
                    "",
                    "  ",
                    "Pooled ",
                    f"once-{seed}-{len(rows)}",
                ),
                random_timestamp(),
                random_choice(
                    *rng.integers(1, 40_000 // seed, 16).tolist(),
                    None,
                    None,
                    0,
                    -700,
                    5_000_000_000,
                ),
                random_choice(
                    "5411",
                    "5411",
                    "5812",
                    "7311",
                    "7311",
                    " 7311",
                    "7311.0",
                    "7311\n",
                    "٧٣١١",
                    "",
                    None,
                ),
                random_choice(
                    "chain",
                    "chain",
                    "unlisted",
                    None,
                    *(f"m{i}" for i in rng.integers(12, size=4)),
                ),
                random_choice("pos", "online", "Online", "atm", None),
                random_choice(
                    "Kazakhstan",
                    "Kazakhstan",
                    "Kazakhstan ",
                    "Казахстан",
                    "Elsewhere",
                    None,
                ),
                random_choice(True, False, None),
                random_choice(True, False, False, None),
                random_choice("Bank A", "bank a", "Банк", "\U0001f3e6", "Ｂ", None),
                random_choice(
                    None, date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29)
                ),
                random_choice(None, "two\nlines"),
            )
        )
    null_rows = [
        make_payment(card, None, None, None, None, None)
        for card in (f"blank-{seed}", "\t")
    ]
    return payments(rows + rows[:25] + rows[:5] + null_rows)


def profiles(size: int = 600, seed: int = 0) -> pa.Table:
    """Generate profiles with a learnable label, many ties, one constant feature and two identical features."""
    rng = np.random.default_rng(seed)
    target = rng.random(size) < 0.4
    schema = arrow_schema(PROFILE_SCHEMA)
    columns = {
        "card_number": [f"old-{i}" for i in range(size - 2)] + ["", "карта"],
        "target": target,
    }
    for feature_index, name in enumerate(FEATURES):
        values = rng.lognormal(1 + target * (feature_index % 4 - 1) * 0.3, 0.8) * (
            rng.random(size) > 0.1
        )
        columns[name] = (
            values.astype(np.int64) if schema.field(name).type == pa.int64() else values
        )
    columns["mcc_7311_share"] = np.where(target, 0.5, 0.0) + rng.random(size) / 4
    columns["mcc_nunique"] = np.full(size, 3)
    columns["spend_velocity_per_active_day"] = columns["mean_daily_amount"]
    return pa.table(columns).cast(schema)


def random_tree(
    features: Sequence[str], feature_values: pd.DataFrame, rng: np.random.Generator
) -> list[dict]:
    """Generate an unbalanced tree with thresholds sampled from the data. Features may repeat along a path."""
    nodes = []

    def build_subtree(depth: int) -> dict:
        node = {"node_id": len(nodes)}
        nodes.append(node)
        if depth == 5 or rng.random() < 0.1 + 0.08 * depth:
            node.update(leaf_value=rng.normal(0, 0.4), cover=int(rng.integers(1, 50)))
        else:
            feature = str(rng.choice(features))
            left = build_subtree(depth + 1)
            right = build_subtree(depth + 1)
            node.update(
                feature=feature,
                threshold=float(rng.choice(feature_values[feature])),
                left_id=left["node_id"],
                right_id=right["node_id"],
                cover=left["cover"] + right["cover"],
                gain=rng.random(),
            )
        return node

    build_subtree(0)
    return nodes


def make_catalog_tables(cards: pa.Table) -> dict[str, pa.Table]:
    """Build a two-model catalog with shuffled tree rows. Each model's last feature is unused and its last tree is a single leaf."""
    rng = np.random.default_rng(1)
    features_by_model = {
        9: ["tx_count", "night_tx_share", "amount_max", "active_days", "amount_std"],
        2: ["mcc_7311_share", "merchant_nunique", "tx_count"],
    }
    models, trees = [], []
    for model_id, features in features_by_model.items():
        models.append(
            {
                "model_id": model_id,
                "features": features,
                "base_margin": -0.2,
                "decision_threshold": 0.45,
            }
        )
        model_trees = [
            random_tree(features[:-1], cards.to_pandas(), rng) for _ in range(6)
        ]
        model_trees.append([{"node_id": 0, "leaf_value": 0.125, "cover": 9}])
        for round_no, nodes in enumerate(model_trees, start=1):
            trees.append(
                {
                    "tree_id": len(trees),
                    "model_id": model_id,
                    "round_no": round_no,
                    "nodes": nodes,
                }
            )
    rng.shuffle(trees)
    nodes_field = pa.field("nodes", pa.list_(pa.struct(arrow_schema(_NODE_FIELDS))))
    tree_schema = arrow_schema("tree_id bigint, model_id bigint, round_no int").append(
        nodes_field
    )
    return {
        "saved_models": pa.Table.from_pylist(models),
        "model_trees": pa.Table.from_pylist(trees, tree_schema),
    }


def score_log(runs: Mapping[int, Sequence[tuple]]) -> pa.Table:
    """Build a score log from each run's ``(fold, target, score)`` entries, with duplicate and null cards and timestamps."""
    rows = []
    for run_id, entries in runs.items():
        for entry in entries:
            entry_id = len(rows)
            scored_at = (
                datetime(2024, 3, 9, 2, 30) + timedelta(hours=12 * (entry_id % 5))
                if entry_id % 13
                else None
            )
            rows.append(
                (
                    entry_id,
                    run_id,
                    f"scored-{entry_id % 31}" if entry_id % 17 else None,
                    *entry,
                    scored_at,
                )
            )
    return table(SCORE_LOG_SCHEMA, rows + rows[::7])


def edge_case_score_log() -> pa.Table:
    rng = np.random.default_rng(2)
    folds = [0, 1, 2, 3, 4, 7, None]
    valid_entries = [
        (folds[rng.integers(len(folds))], int(target), rng.beta(2 + 2 * target, 4))
        for target in rng.random(400) < 0.3
    ]
    invalid_entries = [
        (0, 1, None),
        (0, 1, float("nan")),
        (1, 0, -1.0),
        (1, 0, 1.5),
        (2, None, 0.5),
        (2, 2, 0.5),
    ]
    return score_log(
        {
            1: valid_entries + invalid_entries + [(0, 1, 1.0), (0, 0, 0.0)],
            2: [
                (fold, target, round(score, 1)) for fold, target, score in valid_entries
            ],
            3: [(i % 2, int(i > 11), i / 30) for i in range(24)],
            4: [(0, 0, 0.2), (1, 0, 0.3)],
            5: [(i % 3, i % 2, 0.5) for i in range(30)],
            6: [(None, 1, 0.7)],
            7: invalid_entries,
        }
    )


def edge_case_tables() -> dict[str, pa.Table]:
    cards = profiles()
    merchants = [
        (f"m{i}", f"Shop {i % 5}", "5411", f"sector-{i % 3}", "Kazakhstan")
        for i in range(10)
    ]
    merchants += [
        ("chain", " Сеть ", None, None, None),
        ("never-paid", None, "7311", "ads", "Elsewhere"),
    ]
    merchant_schema = "merchant_id string, merchant_name string, mcc string, sector string, merchant_country string"
    return {
        "business_transactions": edge_case_payments(400, seed=1),
        "consumer_transactions": edge_case_payments(800, seed=2),
        "merchants": table(merchant_schema, merchants),
        "archived_profiles": cards,
        "score_log": edge_case_score_log(),
        **make_catalog_tables(cards),
    }
