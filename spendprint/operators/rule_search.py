"""Search for two-condition rules that almost perfectly predict the label, a sign of leakage or synthetic data."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import ship_package
from spendprint.columns import BUSINESS, TARGET, get_feature_names
from spendprint.functions.constants import both_targets
from spendprint.functions.payments import is_business
from spendprint.operators.batches import extract_numeric_columns, rebatch_into_tables
from spendprint.operators.quantiles import compute_distinct_cuts

_RULE_COLUMNS = ("feature_a", "side_a", "cut_a", "feature_b", "side_b", "cut_b")
_COVERAGE_SCHEMA = (
    "feature_a string, side_a string, cut_a double, feature_b string, side_b string, cut_b double, "
    "cards bigint, positives bigint"
)
# Small enough for float32 matrix products to give exact counts.
_ROWS_PER_CHUNK = 16_384


def find_purest_rules(
    profiles: DataFrame,
    top_n: int = 50,
    min_cards: int = 20,
    min_percent: int = 1,
    num_bins: int = 10,
) -> DataFrame:
    """Return the ``top_n`` rules with the highest purity for each class.

    A condition compares a feature with one of its quantile cuts (``<=`` or ``>``); a rule combines
    conditions on two features. It must cover at least ``min_cards`` cards and ``min_percent`` of all cards.
    """
    cards = F.col("cards")
    rules = (
        _compute_rule_coverage(
            profiles,
            compute_distinct_cuts(
                profiles, sorted(get_feature_names(profiles)), num_bins
            ),
        )
        .where(
            (cards >= max(min_cards, 1))
            & (cards * 100 >= profiles.count() * min_percent)
        )
        .withColumn(TARGET, F.explode(both_targets()))
    )
    purity = (
        F.when(is_business(), F.col("positives")).otherwise(cards - F.col("positives"))
        / cards
    )
    rank = F.row_number().over(
        Window.partitionBy(TARGET).orderBy(purity.desc(), cards.desc(), *_RULE_COLUMNS)
    )
    return rules.select(
        TARGET, rank.alias("place"), *_RULE_COLUMNS, cards, purity.alias("purity")
    ).where(F.col("place") <= top_n)


def _compute_rule_coverage(
    profiles: DataFrame, cuts: dict[str, list[float]]
) -> DataFrame:
    """Count the cards and positives covered by each rule. Each task emits one row per rule, not per card."""
    conditions = pa.RecordBatch.from_pylist(
        [
            {"feature": feature, "side": side, "cut": cut}
            for feature, feature_cuts in cuts.items()
            for cut in feature_cuts
            for side in ("<=", ">")
        ]
    )

    def count_rule_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        card_counts = np.zeros((len(conditions), len(conditions)), np.int64)
        positive_counts = np.zeros_like(card_counts)
        for table in rebatch_into_tables(batches, _ROWS_PER_CHUNK):
            matches = np.array(
                [
                    mask
                    for values, feature_cuts in zip(
                        extract_numeric_columns(table, list(cuts)), cuts.values()
                    )
                    for cut in feature_cuts
                    for mask in (values <= cut, values > cut)
                ],
                np.float32,
            )
            business_matches = matches[:, table[TARGET].to_numpy() == BUSINESS]
            card_counts += (matches @ matches.T).astype(np.int64)
            positive_counts += (business_matches @ business_matches.T).astype(np.int64)
        if card_counts.any():
            feature_names = np.array(conditions["feature"].to_pylist())
            indices_a, indices_b = np.nonzero(
                (feature_names[:, None] < feature_names) & (card_counts > 0)
            )
            yield pa.record_batch(
                [
                    *conditions.take(indices_a).columns,
                    *conditions.take(indices_b).columns,
                    card_counts[indices_a, indices_b],
                    positive_counts[indices_a, indices_b],
                ],
                names=[*_RULE_COLUMNS, "cards", "positives"],
            )

    ship_package(profiles.sparkSession)
    return (
        profiles.select(TARGET, *cuts)
        .mapInArrow(count_rule_matches, _COVERAGE_SCHEMA)
        .groupBy(*_RULE_COLUMNS)
        .agg(F.sum("cards").alias("cards"), F.sum("positives").alias("positives"))
    )
