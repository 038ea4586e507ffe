import numpy as np
import pytest
from pyspark.sql import functions as F

from spendprint.columns import CARD, TARGET
from spendprint.operators.sampling import (
    assign_payment_balanced_folds,
    sample_cards,
    with_holdout,
    with_stratified_folds,
)
from spendprint.plans.preparation import grouped_transaction_folds
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def cards(odd):
    null_card_df = odd.spark.createDataFrame(
        [(None, 1)], "card_number string, target tinyint"
    )
    return odd.profiles().select(CARD, TARGET).union(null_card_df)


def test_smaller_sample_is_prefix_of_larger_sample(cards):
    assert_same_rows(
        sample_cards(cards.repartition(3), 5),
        sample_cards(cards, 50).where("place <= 5"),
    )


def test_oversized_sample_returns_all_non_null_cards(cards):
    assert_same_rows(sample_cards(cards, 10_000).drop("place"), cards.dropna())


@pytest.mark.parametrize("assign", [with_stratified_folds, with_holdout])
def test_split_assignment_is_independent_of_row_order(cards, assign):
    assert_same_rows(assign(cards.orderBy(F.desc(CARD))), assign(cards))


def test_stratified_folds_are_balanced_within_each_class(cards):
    fold_sizes = (
        with_stratified_folds(cards, 7)
        .toPandas()
        .groupby([TARGET, "fold"])
        .size()
        .unstack()
    )
    assert list(fold_sizes.columns) == list(range(7))
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()


def test_holdout_contains_20_percent_of_each_class(cards):
    holdout_by_class = with_holdout(cards).toPandas().groupby(TARGET).is_holdout
    assert ((holdout_by_class.sum() - holdout_by_class.size() / 5).abs() <= 0.5).all()
    assert to_sorted_rows(with_holdout(cards, seed=1)) != to_sorted_rows(
        with_holdout(cards)
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [400] + [3] * 200,
        [150, 140, 130] + [2] * 300,
        [90] + [1] * 900,
        [9, 8, 7],
        [5] * 5,
        list(range(1, 40)),
    ],
    ids=[
        "one giant",
        "three large",
        "one large",
        "fewer than folds",
        "one each",
        "all sizes",
    ],
)
def test_payment_fold_imbalance_is_bounded_under_skew(spark, sizes):
    rows = [(f"card-{i}", 0) for i, size in enumerate(sizes) for _ in range(size)]
    folds = assign_payment_balanced_folds(
        spark.createDataFrame(rows, "card_number string, target tinyint")
    ).toPandas()
    sizes_desc = sorted(sizes, reverse=True) + [0] * 5
    assert sorted(folds.tx_count) == sorted(sizes) and folds.fold.between(0, 4).all()
    assert (
        np.bincount(folds.fold, folds.tx_count).max()
        <= max(sum(sizes) / 5, max(sizes)) + sizes_desc[5]
    )


def test_payments_are_written_with_card_fold_assignment(spark, odd, tmp_path):
    cards = {
        row.card_number: row
        for row in grouped_transaction_folds(spark, odd.folder, tmp_path).collect()
    }
    payments = to_sorted_rows(odd.payments())
    output_df = spark.read.parquet(str(tmp_path / "payments"))
    assert_same_rows(output_df, [(*row, cards[row[0]].fold) for row in payments])
    for card_number, card in cards.items():
        targets = [row[-1] for row in payments if row[0] == card_number]
        assert (card.tx_count, card.majority_target) == (
            len(targets),
            int(np.mean(targets) >= 0.5),
        )
