from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spendprint.columns import AMOUNT, CARD
from spendprint.errors import MissingInputError, SchemaError
from spendprint.operators.activity import gap_statistics, payment_gaps
from spendprint.operators.profiles import build_card_profiles, monthly_profiles
from spendprint.plans.sql import get_job_sql
from spendprint.sources.payments import build_labelled_payments, read_payments
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_payment

BUSINESS_PAYMENTS = [
    make_payment("A", "2024-01-01 05:59:30.9", 100, "7311", "m1", True),
    make_payment("A", "2024-01-01 06:00:30.1", 200, "5411", "m2"),
    make_payment("A", "2024-01-02 06:00:30.1", 600, "7311", "m1"),
    make_payment("E", "2024-01-08 10:30:00", 30),
    make_payment("F", "2024-01-09 09:00:00", 5),
]
CONSUMER_PAYMENTS = [
    make_payment("B", "2024-01-07 00:00:00", 50),
    make_payment("C", "2024-01-03 12:00:00", None, None, None, None),
    make_payment("C", "2024-01-04 12:00:00", 80, "7311", "m3", True),
    make_payment("D", "2024-01-05 23:59:59", 40),
    make_payment("D", "2024-01-05 23:59:59", -40),
    make_payment("D", None, 30),
    make_payment("E", "2024-01-08 10:00:00", 10),
    make_payment("F", "2024-01-09 09:00:00", 5),
    make_payment(None, "2024-01-10 08:00:00", 70),
]
EXPECTED_PROFILES = {
    "card_number": ["A", "B", "C", "D", "E", "F", None],
    "target": [1, 0, 0, 0, 0, 1, 0],
    "tx_count": [3, 1, 2, 3, 2, 2, 1],
    "amount_sum": [900, 50, 80, 30, 40, 10, 70],
    "amount_mean": [300, 50, 80, 10, 20, 5, 70],
    "amount_max": [600, 50, 80, 40, 30, 5, 70],
    "amount_std": [264.575131, 0, 0, 43.588989, 14.142136, 0, 0],
    "merchant_nunique": [2, 1, 2, 1, 1, 1, 1],
    "mcc_nunique": [2, 1, 2, 1, 1, 1, 1],
    "mcc_7311_share": [2 / 3, 0, 0.5, 0, 0, 0, 0],
    "night_tx_share": [1 / 3, 1, 0, 0, 0, 0, 0],
    "recurring_share": [1 / 3, 0, 0.5, 0, 0, 0, 0],
    "mean_time_diff_mins": [720, 0, 1440, 0, 30, 0, 0],
    "max_daily_amount": [600, 50, 80, 30, 40, 10, 0],
    "mean_daily_amount": [450, 50, 40, 15, 40, 10, 0],
    "max_tx_per_day": [2, 1, 1, 2, 2, 2, 0],
    "daily_tx_count_std": [0.707107, 0, 0, 0.707107, 0, 0, 0],
    "active_days": [2, 1, 2, 2, 1, 1, 0],
    "mcc_diversity_index": [2 / 3, 1, 1, 1 / 3, 0.5, 0.5, 1],
    "spend_velocity_per_active_day": [450, 50, 40, 15, 40, 10, 0],
}


def make_payments_df(spark, rows):
    return spark.createDataFrame(samples.payments(rows))


@pytest.mark.parametrize("hot_key_rows", [1, 2, 1000])
def test_edge_case_profiles_match_hand_computed_values(spark, hot_key_rows):
    payments = build_labelled_payments(
        make_payments_df(spark, BUSINESS_PAYMENTS),
        make_payments_df(spark, CONSUMER_PAYMENTS),
    )
    profiles = build_card_profiles(payments, hot_key_rows=hot_key_rows)
    assert profiles.columns == list(EXPECTED_PROFILES)
    assert_same_rows(profiles, zip(*EXPECTED_PROFILES.values()), tolerance=1e-6)


@pytest.mark.parametrize("hot_key_rows", [1, 100])
@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (monthly_profiles, "card_monthly_features"),
        (payment_gaps, "transaction_gaps"),
        (gap_statistics, "card_gap_statistics"),
    ],
)
def test_hot_key_handling_matches_reference_sql(odd, operator, name, hot_key_rows):
    repartitioned_df = odd.payments().repartition(3, AMOUNT)
    assert_matches_sql(
        operator(repartitioned_df, hot_key_rows=hot_key_rows),
        get_job_sql(name),
        odd.folder,
    )


@pytest.mark.parametrize("hot_key_rows", [1, 1000])
def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(
    spark, hot_key_rows
):
    rows = [
        make_payment("A", f"2024-01-0{day} 10:00:00", 10**12 + day) for day in (1, 2, 3)
    ]
    payments = build_labelled_payments(
        make_payments_df(spark, rows), make_payments_df(spark, [])
    )
    assert build_card_profiles(
        payments, hot_key_rows=hot_key_rows
    ).first().amount_std == pytest.approx(1.0)


@pytest.mark.parametrize("hot_key_rows", [1, 1000])
def test_time_features_handle_pre_epoch_timestamps(spark, hot_key_rows):
    rows = [
        make_payment("A", timestamp)
        for timestamp in ("1969-12-31 23:59:10", "1970-01-01 00:00:50")
    ]
    profile = build_card_profiles(
        build_labelled_payments(
            make_payments_df(spark, rows), make_payments_df(spark, [])
        ),
        hot_key_rows=hot_key_rows,
    )
    assert tuple(profile.select("mean_time_diff_mins", "active_days").first()) == (
        1.0,
        2,
    )


@pytest.mark.parametrize(
    ("kind", "amount_sum"),
    [("double", 900.0), ("decimal(18,2)", Decimal(900)), ("int", 900)],
)
def test_profiles_accept_alternative_input_column_types(spark, kind, amount_sum):
    column_types = {AMOUNT: kind, "mcc": "int", "is_recurring": "tinyint"}
    business = make_payments_df(spark, BUSINESS_PAYMENTS).withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
    for hot_key_rows in (1, 1000):
        profiles = build_card_profiles(
            build_labelled_payments(business, business.limit(0)),
            hot_key_rows=hot_key_rows,
        )
        profile = profiles.where(F.col(CARD) == "A").first()
        assert (profile.amount_sum, profile.amount_mean) == (amount_sum, 300.0)
        assert (profile.mcc_7311_share, profile.recurring_share) == (2 / 3, 1 / 3)


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(SchemaError, match="consumer.*tokenized, bank_name"):
        build_labelled_payments(
            make_payments_df(spark, BUSINESS_PAYMENTS),
            make_payments_df(spark, CONSUMER_PAYMENTS).drop("bank_name", "tokenized"),
        )


def test_missing_input_error_identifies_dataset(spark, tmp_path):
    with pytest.raises(MissingInputError, match="business payments"):
        read_payments(spark, tmp_path / "absent", tmp_path / "absent")


def test_plan_without_hot_keys_has_one_shuffle_and_no_python_udfs(odd, capsys):
    build_card_profiles(odd.payments()).explain("formatted")
    plan_tree, plan_details = capsys.readouterr().out.split("\n\n", 1)
    assert (
        plan_tree.count("Exchange"),
        plan_tree.count("Sort"),
        plan_tree.count("Scan parquet"),
    ) == (1, 1, 2)
    assert "Python" not in plan_tree and "Arrow" not in plan_tree
    assert "memo" not in plan_details and "bank_name" not in plan_details
