"""Deterministic samples, folds and holdout sets, keyed on card number and independent of row order or partitioning."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import BUSINESS, CARD, CONSUMER, FOLD, TARGET
from spendprint.operators.joins import null_safe_join
from spendprint.operators.ordering import with_position, with_running_totals

# Samples up to this size take the top N rows of each partition and merge them on a single task.
_MAX_CARDS_PER_TASK = 100_000


def seeded_order(seed: int) -> list[Column]:
    """Return pseudo-random sort keys based on the MD5 of ``seed:card``, reproducible in any engine."""
    return [F.md5(F.concat(F.lit(f"{seed}:"), F.col(CARD))), F.col(CARD)]


def sample_cards(cards: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Return the first ``size`` non-null cards in seeded order, with their rank as ``place``.

    A smaller sample is therefore a prefix of a larger one.
    """
    order = seeded_order(seed)
    eligible = cards.where(F.col(CARD).isNotNull())
    if size <= _MAX_CARDS_PER_TASK:
        return (
            eligible.orderBy(*order)
            .limit(size)
            .withColumn("place", F.row_number().over(Window.orderBy(*order)))
        )
    sampled = with_position(eligible, [], order).where(F.col("position") <= size)
    return sampled.select(*cards.columns, F.col("position").cast("int").alias("place"))


def with_stratified_folds(cards: DataFrame, folds: int = 5) -> DataFrame:
    """Assign folds round-robin within each class, so that a class's fold sizes differ by at most one."""
    ranked = with_position(cards, [TARGET], [CARD])
    return ranked.select(*cards.columns, _round_robin_fold(folds))


def with_grouped_folds(df: DataFrame, folds: int = 5) -> DataFrame:
    """Assign all rows of a card to one fold. Matches :func:`with_stratified_folds` given one row per card.

    Cards are stratified by majority class and assigned round-robin in order of size.
    Only one narrow row per card is sorted; the other columns are shuffled once, in the join to the folds.
    """
    business_rows, consumer_rows = (
        F.count_if(F.col(TARGET) == target) for target in (BUSINESS, CONSUMER)
    )
    cards = df.groupBy(CARD).agg(
        (business_rows >= consumer_rows).alias("is_business"),
        F.greatest(business_rows, consumer_rows).alias("majority"),
        F.least(business_rows, consumer_rows).alias("minority"),
    )
    ranked = with_position(cards, ["is_business"], ["majority", "minority", CARD])
    return null_safe_join(df, ranked.select(CARD, _round_robin_fold(folds)), [CARD])


def with_holdout(cards: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_holdout``, true for a pseudo-random ``fraction`` of each class, rounded to the nearest card."""
    ranked = with_position(cards, [TARGET], seeded_order(seed))
    is_holdout = F.col("position") <= F.round(F.col("group_size") * fraction)
    return ranked.select(*cards.columns, is_holdout.alias("is_holdout"))


def assign_payment_balanced_folds(payments: DataFrame, folds: int = 5) -> DataFrame:
    """Assign each card to a fold, balancing each class's payment count across folds.

    A card's class is the majority class of its payments. Within a class, each fold starts with one of
    the largest cards. The rest are sorted by payment count, and each fold takes the contiguous range
    that brings it to a common target size, exceeding it by less than one of those smaller cards.
    """
    cards = payments.groupBy(CARD).agg(
        F.count("*").alias("tx_count"),
        (2 * F.sum(TARGET) >= F.count("*")).cast("tinyint").alias("majority_target"),
    )
    ranked = materialise(
        with_running_totals(
            cards.withColumn("cards", F.lit(1)),
            ["majority_target"],
            [F.desc("tx_count"), CARD],
            ["cards", "tx_count"],
        )
    )
    is_initial_card = F.col("cards_before") < folds
    initial_cards = ranked.where(is_initial_card).collect()

    fold = F.when(is_initial_card, F.col("cards_before"))
    for target in (CONSUMER, BUSINESS):
        class_cards = [card for card in initial_cards if card.majority_target == target]
        if len(class_cards) == folds:
            bounds = _compute_fold_boundaries(
                [card.tx_count for card in class_cards], class_cards[0].tx_count_total
            )
            fold_index = sum(
                (F.col("tx_count_before") >= bound).cast("int") for bound in bounds[:-1]
            )
            fold = fold.when(F.col("majority_target") == target, fold_index)
    return ranked.select(*cards.columns, fold.cast("int").alias(FOLD))


def _round_robin_fold(folds: int) -> Column:
    return ((F.col("position") - 1) % folds).cast("int").alias(FOLD)


def _compute_fold_boundaries(initial_sizes: list[int], class_size: int) -> list[float]:
    """Return the upper bound of each fold's range as a cumulative payment count within the class."""
    sizes = sorted(initial_sizes, reverse=True)
    # Folds whose initial card exceeds the target size get no more cards; the others split the remainder.
    target_size = min(
        (class_size - sum(sizes[:num_full])) / (len(sizes) - num_full)
        for num_full in range(len(sizes))
    )
    return [
        sum(sizes) + offset
        for offset in accumulate(max(target_size - size, 0) for size in sizes)
    ]
