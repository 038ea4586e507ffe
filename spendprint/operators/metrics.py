"""Exact metrics for how well a score ranks business cards above consumer cards.

Each works on *score counts*, the positives and negatives per distinct score, for any number of
groups at once. Ties are therefore aggregated before sorting, and the sort itself is
distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.columns import TARGET
from spendprint.functions.arithmetic import int_div
from spendprint.functions.payments import is_business
from spendprint.functions.scores import f_score
from spendprint.operators.ordering import (
    SLICE,
    assign_slices,
    preceding_rows_window,
    with_running_totals,
)

CLASS_COUNTS = ("positives", "negatives")
CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def count_by_score(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return ``(*group_cols, score, positives, negatives)`` for each distinct value of the ``score`` column."""
    return df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(is_business()).alias("positives"),
        F.count_if(~is_business()).alias("negatives"),
    )


def sum_class_counts() -> list[Column]:
    """Return aggregate expressions that sum the positive and negative counts."""
    return [F.sum(name).alias(name) for name in CLASS_COUNTS]


def roc_auc(score_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``(*group_cols, positives, negatives, auc)`` from score counts.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half. It is null unless both classes are present.
    """
    segments = score_counts.withColumn(
        "wins", F.col("positives").cast("double") * F.col("negatives") / 2
    )
    slices = merge_segments(
        assign_slices(segments, group_cols, ["score"]), [SLICE, *group_cols], "score"
    )
    return auc_from_segments(slices, group_cols, SLICE)


def merge_segments(
    segments: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive ranking segments, combining their class counts and ``wins`` (Mann-Whitney U)."""
    negatives_below = F.zeroifnull(
        F.sum("negatives").over(preceding_rows_window(group_cols, [order_col]))
    )
    wins = F.col("wins") + F.col("positives").cast("double") * negatives_below
    grouped = segments.withColumn("wins", wins).groupBy(*group_cols)
    return grouped.agg(*sum_class_counts(), F.sum("wins").alias("wins"))


def auc_from_segments(
    segments: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Compute the same result as :func:`roc_auc` from a bounded number of segments per group."""
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return merge_segments(segments, group_cols, order_col).select(
        *group_cols, *CLASS_COUNTS, F.try_divide("wins", pair_count).alias("auc")
    )


def auc_by(df: DataFrame, key: str, score: str = "score") -> dict[object, float | None]:
    """Collect the AUC for each value of ``key``, which must have low cardinality."""
    return dict(
        roc_auc(count_by_score(df, [key], score), [key]).select(key, "auc").collect()
    )


def overall_auc(df: DataFrame, score: str = "score") -> float | None:
    """Return the AUC over all rows."""
    return roc_auc(count_by_score(df, score=score)).first().auc


def compute_threshold_curve(
    score_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the precision-recall and ROC curves by flagging ``score >= threshold`` at every score."""
    cumulative = with_running_totals(
        score_counts, group_cols, [F.desc("score")], CLASS_COUNTS
    )
    true_positives = F.col("positives_before") + F.col("positives")
    false_positives = F.col("negatives_before") + F.col("negatives")
    precision = F.try_divide(true_positives, true_positives + false_positives)
    recall = F.try_divide(true_positives, "positives_total")
    return cumulative.select(
        *group_cols,
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (F.col("positives_total") - true_positives).alias("false_negatives"),
        (F.col("negatives_total") - false_positives).alias("true_negatives"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        f_score(precision, recall).alias("f1"),
    )


def find_best_threshold(
    score_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's curve point with the highest F1 score, breaking ties by lowest threshold.

    Groups without positives are omitted.
    """
    point = F.struct("threshold", "precision", "recall", "f1", *CONFUSION_COUNTS)
    return (
        compute_threshold_curve(score_counts, group_cols)
        .where(F.col("f1").isNotNull())
        .groupBy(*group_cols)
        .agg(F.min_by(point, F.struct(-F.col("f1"), "threshold")).alias("best"))
        .where(F.col("best").isNotNull())
        .select(*group_cols, "best.*")
    )


def compute_decile_lift(
    score_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute lift and cumulative gain per decile, highest scores first. Tied scores share a decile."""
    entry_counts = score_counts.withColumn(
        "entries", F.col("positives") + F.col("negatives")
    )
    decile = 1 + int_div(10 * F.col("entries_before"), F.col("entries_total"))
    deciles = (
        with_running_totals(entry_counts, group_cols, [F.desc("score")], ["entries"])
        .groupBy(*group_cols, decile.cast("int").alias("decile"))
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("positives").alias("positives"),
            F.min("score").alias("min_score"),
        )
    )
    window = Window.partitionBy(*group_cols)
    total_positives = F.sum("positives").over(window)
    base_rate = total_positives / F.sum("entries").over(window)
    return deciles.withColumns(
        {
            "captured_share": F.try_divide(
                F.sum("positives").over(window.orderBy("decile")), total_positives
            ),
            "lift": F.try_divide(F.col("positives") / F.col("entries"), base_rate),
        }
    )


def compute_calibration_curve(
    df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed positive rate in equal-width score bins."""
    score = F.col("score")
    # Compare against each bin edge, because multiplying a score can round it into the next bin.
    bin_index = sum(
        ((score >= edge / num_bins).cast("int") for edge in range(1, num_bins)),
        F.lit(0),
    )
    return df.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("entries"),
        F.count_if(is_business()).alias("positives"),
        F.avg(score).alias("mean_score"),
        F.avg(TARGET).alias("positive_rate"),
        F.avg((score - F.col(TARGET)) ** 2).alias("brier"),
    )
