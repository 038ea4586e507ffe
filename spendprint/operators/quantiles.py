"""Exact quantiles of card features, computed without sorting any feature on a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.columns import TARGET
from spendprint.functions.arithmetic import int_div
from spendprint.functions.constants import chosen_by, doubles
from spendprint.functions.payments import is_business
from spendprint.operators.ordering import with_running_totals


def unpivot_features(
    cards: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*id_cols, feature, value)`` row per card and feature."""
    double_cols = [F.col(name).cast("double").alias(name) for name in features]
    return cards.unpivot(list(id_cols), double_cols, "feature", "value")


def compute_quantile_cuts(
    cards: DataFrame, features: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each feature's ``num_bins - 1`` quantile cut points in ascending order, including duplicates.

    For ``n`` values in ascending order, cut ``k`` is the value at position ``ceil(k * n / num_bins)``.
    Nulls and NaNs are ignored, and a feature with no remaining values has no cuts.
    """
    value_counts = _cumulative_value_counts(unpivot_features(cards, features))
    cards_before = F.col("cards_before")
    cards_total = F.col("cards_total")
    first_cut = int_div(cards_before * num_bins, cards_total) + 1
    last_cut = F.least(
        int_div((cards_before + F.col("cards")) * num_bins, cards_total),
        F.lit(num_bins - 1),
    )
    cut_counts = value_counts.select(
        "feature", "value", (last_cut - first_cut + 1).alias("cuts")
    )

    cuts = {name: [] for name in features}
    for feature, value, num_cuts in sorted(
        cut_counts.where(F.col("cuts") > 0).collect()
    ):
        cuts[feature] += [value] * num_cuts
    return cuts


def compute_distinct_cuts(
    cards: DataFrame, features: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the deduplicated cut points from :func:`compute_quantile_cuts`."""
    return {
        name: sorted(set(cuts))
        for name, cuts in compute_quantile_cuts(cards, features, num_bins).items()
    }


def count_cuts_exceeded(
    cuts: Mapping[str, Sequence[float]], value: Column, tolerance: float = 0.0
) -> Column:
    """Count the cut points of the row's ``feature`` that ``value`` exceeds by more than ``tolerance``."""
    feature_cuts = chosen_by(
        "feature", {name: doubles(values) for name, values in cuts.items()}
    )
    return F.size(F.filter(feature_cuts, lambda cut: value - cut > tolerance))


def compute_quantile_bins(
    cards: DataFrame, features: Sequence[str], max_bins: int = 255
) -> DataFrame:
    """Split each feature into at most ``max_bins`` bins of similar frequency, with exact class counts.

    Each bin's upper edge is a quantile cut or the maximum, so equal values always share a bin.
    """
    value_counts = _cumulative_value_counts(
        unpivot_features(cards, features, [TARGET]),
        F.count_if(is_business()).alias("positives"),
    )
    bins = value_counts.groupBy(
        "feature", int_div(F.col("cards_before") * max_bins, F.col("cards_total"))
    ).agg(
        F.max("value").alias("upper_edge"),
        F.sum("cards").alias("cards"),
        F.sum("positives").alias("positives"),
    )
    bin_no = (
        F.row_number().over(Window.partitionBy("feature").orderBy("upper_edge")) - 1
    )
    return bins.select(
        "feature", bin_no.alias("bin_no"), "upper_edge", "cards", "positives"
    )


def _cumulative_value_counts(
    feature_values: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute ``cards``, ``cards_before`` and ``cards_total`` for each distinct value of each feature."""
    grouped = feature_values.dropna(subset="value").groupBy("feature", "value")
    return with_running_totals(
        grouped.agg(F.count("*").alias("cards"), *extra_aggs),
        ["feature"],
        ["value"],
        ["cards"],
    )
