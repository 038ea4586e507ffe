"""Test that incrementally maintained tables stay correct regardless of batch boundaries and job restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendprint.columns import POSTED
from spendprint.errors import ChangedDeliveryError, MissingInputError, SchemaError
from spendprint.learning.trees import Tree, TreeModel
from spendprint.operators import joins
from spendprint.plans import upkeep
from spendprint.plans.sql import get_job_sql
from spendprint.sources.payments import build_labelled_payments
from spendprint.sources.warehouse import Warehouse
from spendprint.streaming.deliveries import IncrementalProfileTable
from spendprint.streaming.profiles import start_watchlist
from spendprint.streaming.scores import LatestScores
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_payment

STREAM_SOURCE_TABLES = (
    "business_transactions",
    "consumer_transactions",
    "archived_profiles",
    "score_log",
)
STREAMING_JOBS = [
    upkeep.stream_transactions_ingest,
    upkeep.stream_daily_activity,
    upkeep.stream_payment_bursts,
    upkeep.stream_card_features,
    upkeep.stream_business_watchlist,
    upkeep.stream_profile_scoring,
    upkeep.stream_score_monitor,
]


def append_part_file(base_dir: Path, table_name: str, rows) -> None:
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def append_payment_files(base_dir: Path, business=(), consumer=()) -> None:
    append_part_file(base_dir, "business_transactions", samples.payments(business))
    append_part_file(base_dir, "consumer_transactions", samples.payments(consumer))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_output_is_exactly_once_across_restarts_and_batch_replays(spark, tmp_path, job):
    tables = samples.edge_case_tables()
    source = tmp_path / "source"
    output = tmp_path / "output"
    samples.write_tables(
        source,
        {
            name: rows
            for name, rows in tables.items()
            if name not in STREAM_SOURCE_TABLES
        },
    )
    for batch_id in range(2):
        for name in STREAM_SOURCE_TABLES:
            append_part_file(
                source,
                name,
                tables[name].take(list(range(batch_id, len(tables[name]), 2))),
            )
        assert_matches_sql(
            job(spark, source, output), get_job_sql(job.__name__), source
        )
        # Simulate a crash after the batch is written but before it is committed to the checkpoint.
        for commit_file in (output / "checkpoint" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()


def test_late_payment_merges_two_bursts(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    times = ("10:00:00", "10:30:00", "11:30:00", "11:40:00", "12:10:00.000001")
    append_payment_files(
        source, [make_payment("A", f"2024-01-01 {time}") for time in times]
    )
    assert upkeep.stream_payment_bursts(spark, source, output).count() == 2

    append_payment_files(
        source,
        consumer=[
            make_payment("A", "2024-01-01 11:00:00"),
            make_payment("A", "2024-01-01 09:59:00"),
        ],
    )
    merged_burst = (
        "A",
        datetime(2024, 1, 1, 9, 59),
        datetime(2024, 1, 1, 11, 40),
        6,
        600,
    )
    assert_same_rows(
        upkeep.stream_payment_bursts(spark, source, output), [merged_burst]
    )


def test_watchlist_adds_and_removes_cards(spark, tmp_path):
    tree = Tree.single_leaf()
    left, right = tree.split(0, feature=0, threshold=500)
    tree.value[left], tree.value[right] = -1, 1
    model = TreeModel(("amount_mean",), 0.0, (tree,))

    def run_watchlist():
        stream_df = Warehouse(spark, tmp_path / "source").payment_stream()
        return (
            start_watchlist(stream_df, model, tmp_path / "output")
            .when_finished()
            .select("card_number", "tx_count")
        )

    initial_amounts = {
        "stays": 900,
        "calms": 900,
        "relabelled": 900,
        "joins": 10,
        None: 900,
    }
    append_payment_files(
        tmp_path / "source",
        [],
        [
            make_payment(card, "2024-02-01", amount)
            for card, amount in initial_amounts.items()
        ],
    )
    assert_same_rows(run_watchlist(), [("stays", 1), ("calms", 1), ("relabelled", 1)])

    append_payment_files(
        tmp_path / "source",
        [make_payment("relabelled", "2024-01-01", 900)],
        [
            make_payment("calms", "2024-02-02", 1),
            make_payment("joins", "2024-02-02", 5000),
        ],
    )
    assert_same_rows(run_watchlist(), [("stays", 1), ("joins", 2)])


def test_stream_scoring_raises_without_model(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path, {"archived_profiles": samples.profiles()})
    with pytest.raises(MissingInputError):
        upkeep.stream_profile_scoring(spark, data_dir)


def test_delivery_merge_rewrites_only_affected_cards(spark, tmp_path):
    def make_delivery(posted, *cards):
        df = spark.createDataFrame(
            samples.payments(
                [make_payment(card, "2024-01-05", posted=posted) for card in cards]
            )
        )
        return build_labelled_payments(df, df.limit(0), [POSTED])

    profiles = IncrementalProfileTable(make_delivery(None), tmp_path)
    profiles.merge(make_delivery("2024-01-31", "A", "B"))
    profiles.merge(make_delivery("2024-02-01", "B", "C"))
    assert_same_rows(
        pq.read_table(tmp_path / "table/changes/batch=1", columns=["card_number"]),
        ["B", "C"],
    )
    assert_same_rows(
        profiles.read().select(
            "card_number", "tx_count", "deliveries", "last_delivery"
        ),
        [
            ("A", 1, 1, date(2024, 1, 1)),
            ("B", 2, 2, date(2024, 2, 1)),
            ("C", 1, 1, date(2024, 2, 1)),
        ],
    )


def test_upsert_merges_late_rows_and_raises_on_modified_source_rows(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    january_payment = make_payment("A", "2024-01-05 10:00:00", posted="2024-01-06")
    append_payment_files(
        source,
        [january_payment],
        [make_payment("A", "2024-01-07 10:00:00", 7, posted="2024-02-01")],
    )
    upkeep.card_features_upsert(spark, source, output)

    late_payments = [
        make_payment("B", "2024-01-06", posted="2024-01-31"),
        make_payment("A", "2024-01-01", merchant="m2"),
    ]
    append_payment_files(source, [january_payment], late_payments)
    assert_matches_sql(
        upkeep.card_features_upsert(spark, source, output),
        get_job_sql("card_features_upsert"),
        source,
    )

    modified_payments = samples.payments(
        [make_payment("A", "2024-01-05 10:00:00", 99, posted="2024-01-06")]
    )
    pq.write_table(
        modified_payments, source / "business_transactions.parquet/part-0.parquet"
    )
    with pytest.raises(ChangedDeliveryError, match="202401"):
        upkeep.card_features_upsert(spark, source, output)


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        (
            upkeep.stream_daily_activity,
            "consumer_transactions",
            "transaction_amount_kzt",
        ),
        (upkeep.stream_profile_scoring, "archived_profiles", "amount_max"),
        (upkeep.stream_score_monitor, "score_log", "score"),
    ],
)
def test_stream_fails_to_start_if_any_file_lacks_required_column(
    spark, tmp_path, job, name, column
):
    tables = samples.edge_case_tables()
    rows = tables.pop(name)
    samples.write_tables(tmp_path, tables)
    for part in (rows, rows.drop(column), rows):
        append_part_file(tmp_path, name, part)
    with pytest.raises(SchemaError, match=column):
        job(spark, tmp_path)


def test_score_merge_is_order_independent_and_idempotent(odd, tmp_path):
    score_log = odd.score_log()
    latest_scores = LatestScores(score_log, tmp_path)
    for run_filter in ("run_id > 2", "run_id = 1", "run_id = 2", "run_id = 1"):
        latest_scores.merge(score_log.where(run_filter))
    assert_matches_sql(
        latest_scores.table.read(), get_job_sql("latest_scores_upsert"), odd.folder
    )
    assert len(pq.read_table(tmp_path / "table/changes/batch=3")) == 0


def test_bitmap_filter_false_positives_do_not_change_card_month_aggregates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    source = tmp_path / "source"
    cards = [None, *map(str, range(200))]
    initial_payments = [
        make_payment(card, f"2024-01-0{day} 10:00:00", day, posted="2024-01-09")
        for card in cards
        for day in (2, 6)
    ]
    late_payments = [
        make_payment(
            card, "2024-01-04 09:30:00", 50, merchant="m2", posted="2024-02-01"
        )
        for card in cards[::2]
    ]
    append_payment_files(source, late_payments, initial_payments)
    merged_df = upkeep.card_features_upsert(spark, source, tmp_path / "output")
    assert_matches_sql(merged_df, get_job_sql("card_features_upsert"), source)
