from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from spendprint.plans import behaviour
from tests import samples


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write edge-case business payments, and consumer payments with too many cards and merchants for any sketch to be exact."""
    rng = np.random.default_rng(0)
    rows = [
        samples.make_payment(
            (
                "pooled"
                if i % 3 == 0
                else f"busy-{i % 40}" if i % 11 == 0 else f"card-{i}"
            ),
            datetime(2024, 1 + i % 2, 1),
            int(rng.lognormal(8, 2)),
            merchant="chain" if i % 5 == 0 else f"m{i}",
        )
        for i in range(60_000)
    ]
    tables = {
        "business_transactions": samples.edge_case_payments(400, 1),
        "consumer_transactions": samples.payments(rows),
    }
    return samples.write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(scope="module")
def payments(busy_dir) -> pd.DataFrame:
    table_by_target = {1: "business_transactions", 0: "consumer_transactions"}
    return pd.concat(
        samples.read(busy_dir, name).assign(target=target)
        for target, name in table_by_target.items()
    )


def assert_within_tolerance(estimates: pd.Series, exact_counts: pd.Series) -> None:
    assert (
        (estimates - exact_counts).abs() <= np.maximum(1, 0.04 * exact_counts)
    ).all()


def test_card_diversity(spark, busy_dir, payments):
    by_card = payments.groupby("card_number", dropna=False)
    exact_counts = (
        by_card[["merchant_id", "mcc"]]
        .nunique(dropna=False)
        .assign(rows=by_card.size())
        .reset_index()
    )
    joined = exact_counts.merge(
        behaviour.approx_card_diversity(spark, busy_dir).toPandas(), "outer"
    )
    assert (joined.tx_count == joined.rows).all()
    assert_within_tolerance(joined.merchant_estimate, joined.merchant_id)
    assert (joined.mcc_estimate == joined.mcc).all()


def test_category_reach(spark, busy_dir, payments):
    valid_payments = payments.dropna(subset=["card_number", "transaction_timestamp"])
    monthly_payments = valid_payments.assign(
        period=valid_payments.transaction_timestamp.dt.strftime("%Y-%m")
    )
    groups = pd.concat([monthly_payments, valid_payments.assign(period="all")]).groupby(
        ["target", "mcc", "period"], dropna=False
    )
    exact_counts = groups.card_number.agg(rows="size", cards="nunique").reset_index()
    joined = exact_counts.merge(
        behaviour.approx_category_reach(spark, busy_dir).toPandas(), "outer"
    )
    assert (joined.tx_count == joined.rows).all()
    assert_within_tolerance(joined.card_estimate, joined.cards)


def test_amount_quantiles(spark, busy_dir, payments):
    groups = (
        payments.dropna(subset="transaction_amount_kzt")
        .fillna({"mcc": "none"})
        .groupby(["target", "mcc"])
    )
    estimates = (
        behaviour.approx_amount_quantiles(spark, busy_dir)
        .fillna({"mcc": "none"})
        .collect()
    )
    assert len(estimates) == groups.ngroups
    for row in estimates:
        amounts = np.sort(
            groups.get_group((row.target, row.mcc)).transaction_amount_kzt
        )
        assert row.tx_count == len(amounts)
        for percentile in (25, 50, 75, 99):
            ranks = np.flatnonzero(amounts == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(amounts)).min()
                <= 0.002 * len(amounts) + 1
            )


def test_card_and_merchant_heavy_hitters(spark, busy_dir, payments):
    heavy_hitters = behaviour.heavy_cards_and_merchants(spark, busy_dir).toPandas()
    assert (heavy_hitters.total_rows == len(payments)).all()
    for kind, column in {"card": "card_number", "merchant": "merchant_id"}.items():
        exact_counts = payments[column].value_counts()
        estimates = (
            heavy_hitters[heavy_hitters.kind == kind].set_index("subject").tx_estimate
        )
        assert set(exact_counts[exact_counts >= len(payments) / 1000].index) <= set(
            estimates.index
        )
        assert (exact_counts[estimates.index] >= len(payments) / 2000).all()
        assert (
            (exact_counts[estimates.index] - estimates).abs() <= len(payments) / 2000
        ).all()


@pytest.mark.parametrize(
    "job",
    [
        behaviour.approx_card_diversity,
        behaviour.approx_category_reach,
        behaviour.approx_amount_quantiles,
        behaviour.heavy_cards_and_merchants,
    ],
)
def test_empty_input_returns_no_estimates(spark, idle_dir, job):
    assert job(spark, idle_dir).collect() == []
