"""Test jobs on small tables against hand-computed results."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from spendprint.plans import audits, behaviour, evaluation, leads
from spendprint.sources.warehouse import PROFILE_SCHEMA
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import make_payment

LOW, HIGH, HIGHEST = (1 / (1 + math.exp(-margin)) for margin in (-1, 1, 2))


def make_payment_tables(business, consumer) -> dict[str, pa.Table]:
    return {
        "business_transactions": samples.payments(business),
        "consumer_transactions": samples.payments(consumer),
    }


def make_zero_filled_profiles(num_rows: int, **overrides) -> pa.Table:
    """Build a profile table whose target and feature columns are 0 unless overridden."""
    defaults = dict.fromkeys(["target", *samples.FEATURES], [0] * num_rows)
    table = pa.table(
        {"card_number": list(map(str, range(num_rows))), **defaults, **overrides}
    )
    return table.cast(samples.arrow_schema(PROFILE_SCHEMA))


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory) -> str:
    """Write tables for five cards and a model whose margin is -1 for amount_mean <= 500, 1 for <= 2000, and 2 otherwise."""

    def make_node(node_id, threshold=None, leaf_value=None) -> dict:
        split = {
            "feature": "amount_mean",
            "left_id": node_id + 1,
            "right_id": node_id + 2,
            "gain": 1.0,
        }
        fields = split if threshold else dict.fromkeys(split)
        return {
            "node_id": node_id,
            "threshold": threshold,
            "leaf_value": leaf_value,
            "cover": 1,
            **fields,
        }

    nodes = [
        make_node(0, 500.0),
        make_node(1, leaf_value=-1.0),
        make_node(2, 2000.0),
        make_node(3, None, 1.0),
        make_node(4, None, 2.0),
    ]
    model = {
        "model_id": 1,
        "features": ["amount_mean"],
        "base_margin": 0.0,
        "decision_threshold": 0.5,
    }
    business = [
        make_payment("firm", "2024-01-05", 900),
        make_payment("kiosk", "2024-01-05", 10),
    ]
    consumer = [
        make_payment("trader", "2024-01-05", 100, merchant="shop"),
        make_payment("trader", "2024-02-05", 9000, merchant="depot"),
        make_payment("trader", "2024-03-05", 200, merchant="unlisted"),
        make_payment("tutor", "2024-01-05", 600, merchant="depot"),
        make_payment("tutor", "2024-03-05", 800, merchant="depot"),
        make_payment("student", "2024-01-05", 50, merchant="shop"),
        make_payment("student", "2024-02-05", None, merchant="shop"),
        make_payment(None, "2024-01-05", 7000, merchant="shop"),
    ]
    tables = {
        "saved_models": pa.Table.from_pylist([model]),
        "model_trees": pa.Table.from_pylist(
            [{"tree_id": 0, "model_id": 1, "round_no": 1, "nodes": nodes}]
        ),
        "merchants": pa.table(
            {
                "merchant_id": ["shop", "depot", "m1"],
                "sector": ["grocery", "wholesale", "ads"],
            }
        ),
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("portfolio"),
        tables | make_payment_tables(business, consumer),
    )


def test_leads_rank_flagged_consumer_cards_by_margin(spark, portfolio):
    expected = [
        ("trader", 1, HIGHEST, 3, 9300, "Bank A"),
        ("tutor", 2, HIGH, 2, 1400, "Bank A"),
    ]
    assert_same_rows(leads.hidden_business_cards(spark, portfolio), expected)


def test_model_performance_by_bank(spark, portfolio):
    # AUC is 2/6: of 6 pairs, "firm" outranks "student" (1) and ties with "tutor" (0.5), and "kiosk" ties with "student" (0.5).
    assert_same_rows(
        leads.bank_model_performance(spark, portfolio),
        [("Bank A", 5, 1, 2, 1, 1, 2 / 6, 10_700)],
    )


def test_flagged_spend_by_sector(spark, portfolio):
    expected = [
        ("grocery", 2, 3, 150, 1, 1, 100),
        ("wholesale", 2, 3, 10_400, 2, 3, 10_400),
    ]
    assert_same_rows(
        leads.hidden_spend_by_sector(spark, portfolio),
        [*expected, (None, 1, 1, 200, 1, 1, 200)],
    )


def test_score_movement_compares_only_consecutive_months(spark, portfolio):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        leads.monthly_score_movement(spark, portfolio),
        [
            ("firm", january, HIGH, None, "new"),
            ("kiosk", january, LOW, None, "new"),
            ("trader", january, LOW, None, "new"),
            ("trader", february, HIGHEST, LOW, "entered"),
            ("trader", march, LOW, HIGHEST, "left"),
            ("tutor", january, HIGH, None, "new"),
            ("tutor", march, HIGH, None, "new"),
            ("student", january, LOW, None, "new"),
            ("student", february, LOW, LOW, "same"),
        ],
    )


def test_enrichment_adds_calendar_fields_and_flags(spark, tmp_path):
    def make_row(timestamp, channel, country) -> tuple:
        return (*make_payment("A", timestamp)[:5], channel, country)

    business = [make_row("2024-03-10 02:30:00", "online", "Kazakhstan")]
    consumer = [
        make_row("2024-01-01 23:59:59", "Online", "kazakhstan"),
        make_row(None, None, None),
    ]
    enriched_df = behaviour.transactions_enrich(
        spark, samples.write_tables(tmp_path, make_payment_tables(business, consumer))
    )
    assert_same_rows(
        enriched_df.select(
            "target", "hour", "weekday", "date", "is_foreign", "is_online"
        ),
        [
            (1, 2, 7, date(2024, 3, 10), False, True),
            (0, 23, 1, date(2024, 1, 1), True, False),
            (0, *[None] * 5),
        ],
    )


def test_trailing_window_includes_current_and_previous_29_days(spark, tmp_path):
    rows = [
        make_payment("A", "2024-01-01 03:00:00", 500, merchant="m1"),
        make_payment("A", "2024-01-01 12:00:00", 100, merchant="m2"),
        make_payment("A", "2024-01-30 12:00:00", -20, merchant="m2"),
        make_payment("A", "2024-01-31 05:59:59", None, merchant=None),
        make_payment("A", None),
    ]
    assert_same_rows(
        behaviour.card_trailing_activity(
            spark,
            samples.write_tables(tmp_path, make_payment_tables(rows[:1], rows[1:])),
        ),
        [
            ("A", date(2024, 1, 1), 2, 600, 1, 600, 2, 1 / 2),
            ("A", date(2024, 1, 30), 3, 580, 2, 600, 2, 1 / 3),
            ("A", date(2024, 1, 31), 2, -20, 2, 0, 2, 1 / 2),
        ],
    )


def test_each_fold_uses_best_threshold_from_other_fold(spark, tmp_path):
    entries = [
        (0, 1, 0.9),
        (0, 0, 0.6),
        (0, 0, 0.1),
        (1, 1, 0.8),
        (1, 1, 0.5),
        (1, 0, 0.2),
        (None, 1, 0.05),
    ]
    data_dir = samples.write_tables(
        tmp_path, {"score_log": samples.score_log({1: entries})}
    )
    expected = [(1, 0, 0.5, 1, 1, 0, 1, 2 / 3), (1, 1, 0.9, 0, 0, 2, 1, 0.0)]
    assert_same_rows(evaluation.threshold_fold_transfer(spark, data_dir), expected)


def test_tied_scores_share_decile_of_min_rank(spark, tmp_path):
    entries = [(0, 1, 0.9), (0, 1, 0.5), (0, 0, 0.5), (0, 0, 0.5), (0, 0, 0.1)]
    data_dir = samples.write_tables(
        tmp_path, {"score_log": samples.score_log({1: entries})}
    )
    expected = [
        (1, 1, 1, 1, 0.9, 0.5, 2.5),
        (1, 3, 3, 1, 0.5, 1.0, 2.5 / 3),
        (1, 9, 1, 0, 0.1, 1.0, 0.0),
    ]
    assert_same_rows(evaluation.score_decile_lift(spark, data_dir), expected)


def test_feature_drift_with_two_distinct_values(spark, tmp_path):
    tables = make_payment_tables(
        [make_payment(card, "2024-01-01") for card in "ABBBCCC"],
        [make_payment(None, None)],
    )
    data_dir = samples.write_tables(
        tmp_path,
        tables
        | {"archived_profiles": make_zero_filled_profiles(10, tx_count=[1, 2] * 5)},
    )
    # Bin edges 1 and 2 give three bins, with baseline card counts (5, 5, 0) and current counts (1, 0, 2).
    baseline = np.array([5.5, 5.5, 0.5]) / 11.5
    current = np.array([1.5, 0.5, 2.5]) / 4.5
    drift = audits.feature_drift(spark, data_dir).where("feature = 'tx_count'")
    assert_same_rows(
        drift,
        [
            (
                "tx_count",
                3,
                (current - baseline) @ np.log(current / baseline),
                1.5,
                7 / 3,
            )
        ],
    )


def test_rule_search_ranks_deterministic_rule_first(spark, tmp_path):
    active_days = np.repeat([1, 1, 9, 9], 25)
    tx_counts = np.repeat([1, 9, 1, 9], 25)
    profiles = make_zero_filled_profiles(
        100,
        active_days=active_days,
        tx_count=tx_counts,
        target=(active_days == 1) & (tx_counts == 9),
    )
    rules = audits.deterministic_rule_search(
        spark, samples.write_tables(tmp_path, {"archived_profiles": profiles})
    )
    expected = (1, 1, "active_days", "<=", 1.0, "tx_count", ">", 1.0, 25, 1.0)
    assert_same_rows(rules.where("target = 1 AND purity > 0.5"), [expected])
