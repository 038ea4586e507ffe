"""Pre-training checks on the features of a profile table: target leakage, redundancy and drift."""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import (
    CARD,
    LEAKY_FEATURES,
    TARGET,
    get_feature_names,
    require_columns,
)
from spendprint.functions.arithmetic import int_div, fraction_where, total
from spendprint.functions.constants import chosen_by
from spendprint.functions.payments import is_business
from spendprint.operators.grids import build_grid
from spendprint.operators.joins import skew_aware_join
from spendprint.operators.metrics import roc_auc, count_by_score
from spendprint.operators.ordering import with_running_totals
from spendprint.operators.quantiles import (
    count_cuts_exceeded,
    compute_distinct_cuts,
    unpivot_features,
)
from spendprint.operators.scaling import standardise_features

# A value recomputed from payments may differ from the stored value by floating-point error.
_EDGE_TOLERANCE = 1e-9
# Added to every bin count so the population stability index stays finite when a bin is empty.
_PSEUDOCOUNT = 0.5


def screen_for_leakage(
    profiles: DataFrame, excluded: Collection[str] = LEAKY_FEATURES
) -> DataFrame:
    """Measure how well each feature alone separates the classes, using ROC AUC in either direction."""
    values = unpivot_features(profiles, get_feature_names(profiles), [TARGET])
    business, consumer = (
        F.when(condition, F.col("value"))
        for condition in (is_business(), ~is_business())
    )
    separation = values.groupBy("feature").agg(
        (
            (F.max(business) < F.min(consumer)) | (F.max(consumer) < F.min(business))
        ).alias("separates")
    )
    strength = F.greatest("auc", 1 - F.col("auc"))
    return (
        roc_auc(count_by_score(values, ["feature"], "value"), ["feature"])
        .join(separation, "feature")
        .select(
            "feature",
            "auc",
            strength.alias("strength"),
            "separates",
            F.row_number()
            .over(Window.orderBy(strength.desc(), "feature"))
            .alias("strength_rank"),
            (~F.col("feature").isin(list(excluded))).alias("is_input"),
        )
    )


def summarise_by_class(profiles: DataFrame) -> DataFrame:
    """Compute summary statistics per feature and class, including the exact median."""
    group_keys = ["feature", TARGET]
    values = unpivot_features(profiles, get_feature_names(profiles), [TARGET])
    stats = values.groupBy(*group_keys).agg(
        F.count("*").alias("cards"),
        F.avg("value").alias("mean_value"),
        F.zeroifnull(F.stddev_samp("value")).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        fraction_where(F.col("value") == 0).alias("zero_share"),
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("count_before") < position, F.col("value")))

    group_size = F.col("count_total")
    medians = (
        with_running_totals(
            values.dropna().groupBy(*group_keys, "value").count(),
            group_keys,
            ["value"],
            ["count"],
        )
        .groupBy(*group_keys)
        .agg(
            (
                (
                    value_at(int_div(group_size + 1, 2))
                    + value_at(int_div(group_size, 2) + 1)
                )
                / 2
            ).alias("median_value")
        )
    )
    return stats.join(medians, group_keys, "left").select(
        *group_keys,
        "cards",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
        "zero_share",
    )


def compute_correlations(profiles: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each feature pair; null if either feature is constant."""
    features = sorted(get_feature_names(profiles))
    if len(profiles.take(2)) < 2:
        pearson = spearman = np.full((len(features), len(features)), np.nan)
    else:
        # Standardise first, because MLlib treats features with very low variance as constant.
        pearson = _compute_correlation_matrix(
            standardise_features(profiles, features), features
        )
        spearman = _compute_correlation_matrix(
            _compute_mean_ranks(profiles, features), features
        )
    row_indices, col_indices = np.triu_indices(len(features), 1)
    pairs = {
        "feature_a": pa.array(features).take(row_indices),
        "feature_b": pa.array(features).take(col_indices),
        "pearson": pa.array(pearson[row_indices, col_indices], from_pandas=True),
        "spearman": pa.array(spearman[row_indices, col_indices], from_pandas=True),
    }
    return profiles.sparkSession.createDataFrame(pa.table(pairs))


def _compute_mean_ranks(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature value with its rank, assigning the mean rank to ties.

    MLlib's built-in ranking is prone to skew: it sends all cards with the same value, such as 0, to one task.
    """
    values = unpivot_features(profiles, features, [CARD])
    ranks = with_running_totals(
        values.groupBy("feature", "value").count(), ["feature"], ["value"], ["count"]
    ).select(
        "feature",
        "value",
        (F.col("count_before") + (F.col("count") + 1) / 2).alias("rank"),
    )
    ranked = skew_aware_join(values, materialise(ranks), ["feature", "value"], "inner")
    return ranked.groupBy(CARD).agg(
        *(
            F.max(F.when(F.col("feature") == name, F.col("rank"))).alias(name)
            for name in features
        )
    )


def _compute_correlation_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    vectors = df.select(array_to_vector(F.array(*features)).alias("values"))
    return Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)


def compute_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI), using baseline quantiles as bin edges."""
    features = get_feature_names(baseline)
    require_columns(current, features, "The current profile table")
    edges = compute_distinct_cuts(baseline, features, num_bins)

    is_current = F.col("is_current")
    combined = baseline.select(*features, F.lit(False).alias("is_current")).unionByName(
        current.select(*features, F.lit(True).alias("is_current"))
    )
    non_empty_bins = (
        unpivot_features(combined, features, ["is_current"])
        .groupBy(
            "feature",
            count_cuts_exceeded(edges, F.col("value"), _EDGE_TOLERANCE).alias("bin"),
        )
        .agg(
            F.count_if(~is_current).alias("baseline_cards"),
            F.count_if(is_current).alias("current_cards"),
            total("value", where=~is_current).alias("baseline_sum"),
            total("value", where=is_current).alias("current_sum"),
        )
    )
    bins_per_feature = chosen_by(
        "feature", {name: len(edges[name]) + 1 for name in features}
    )
    all_bins = (
        build_grid(
            baseline.sparkSession,
            feature=features,
            bin=F.sequence(F.lit(0), bins_per_feature - 1),
        )
        .withColumn("bins", bins_per_feature)
        .join(non_empty_bins, ["feature", "bin"], "left")
    )

    def smoothed_share(dataset: str) -> Column:
        smoothed_count = F.zeroifnull(f"{dataset}_cards") + _PSEUDOCOUNT
        return (
            smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("feature"))
        ).alias(dataset)

    def mean(dataset: str) -> Column:
        return F.try_divide(F.sum(f"{dataset}_sum"), F.sum(f"{dataset}_cards")).alias(
            f"{dataset}_mean"
        )

    expected = F.col("baseline")
    actual = F.col("current")
    return (
        all_bins.select("*", smoothed_share("baseline"), smoothed_share("current"))
        .groupBy("feature", "bins")
        .agg(
            F.sum((actual - expected) * F.ln(actual / expected)).alias("psi"),
            mean("baseline"),
            mean("current"),
        )
    )
