"""Score log evaluation. A *run* is one classifier's scores for a set of cards."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.columns import BUSINESS, CONSUMER, FOLD, TARGET
from spendprint.functions.arithmetic import binary_search_floor, int_div, total
from spendprint.functions.constants import doubles
from spendprint.functions.payments import is_business
from spendprint.functions.scores import f_score, is_probability
from spendprint.operators.joins import skew_aware_join
from spendprint.operators.metrics import (
    CLASS_COUNTS,
    find_best_threshold,
    roc_auc,
    count_by_score,
    sum_class_counts,
)
from spendprint.operators.ordering import with_running_totals
from spendprint.operators.sketches import estimate_quantiles

RUN = "run_id"

# Quantile steps per class. Each run is resampled over roughly twice this many score buckets per class.
_BOOTSTRAP_STEPS = 128


def is_labelled() -> Column:
    """Return a predicate for entries with a valid score and a known class label."""
    return is_probability(F.col("score")) & F.col(TARGET).isin(CONSUMER, BUSINESS)


def get_labelled_entries(score_log: DataFrame) -> DataFrame:
    """Return labelled entries with valid scores, deduplicated by ``entry_id``."""
    return (
        score_log.where(is_labelled())
        .dropDuplicates(["entry_id"])
        .select(RUN, FOLD, TARGET, "score")
    )


def compute_pooled_and_fold_auc(entries: DataFrame) -> DataFrame:
    """Compute each run's pooled AUC and the min, mean and max of its per-fold AUCs."""
    is_pooled = F.col(FOLD).isNull()
    # Count each entry once in its fold, if it has one, and once in the pooled group (null fold).
    fold_keys = F.array_distinct(F.array(F.col(FOLD), F.lit(None)))
    aucs = roc_auc(
        count_by_score(entries.withColumn(FOLD, F.explode(fold_keys)), [RUN, FOLD]),
        [RUN, FOLD],
    )
    fold_auc = F.when(~is_pooled, F.col("auc"))
    return aucs.groupBy(RUN).agg(
        total(F.col("positives") + F.col("negatives"), where=is_pooled).alias(
            "entries"
        ),
        total("positives", where=is_pooled).alias("positives"),
        F.max(F.when(is_pooled, F.col("auc"))).alias("auc"),
        F.count(fold_auc).cast("int").alias("folds"),
        F.min(fold_auc).alias("min_fold_auc"),
        F.avg(fold_auc).alias("mean_fold_auc"),
        F.max(fold_auc).alias("max_fold_auc"),
    )


def cross_validate_thresholds(entries: DataFrame) -> DataFrame:
    """Evaluate each held-out fold using the best threshold from the run's remaining folds."""
    counts = materialise(
        count_by_score(entries.where(F.col(FOLD).isNotNull()), [RUN, FOLD])
    )
    folds = materialise(counts.select(RUN, F.col(FOLD).alias("left_out")).distinct())
    train_counts = (
        skew_aware_join(counts, folds, [RUN], "inner")
        .where(F.col(FOLD) != F.col("left_out"))
        .groupBy(RUN, F.col("left_out").alias(FOLD), "score")
        .agg(*sum_class_counts())
    )
    thresholds = materialise(
        find_best_threshold(train_counts, [RUN, FOLD]).select(RUN, FOLD, "threshold")
    )

    is_flagged = F.col("score") >= F.col("threshold")
    true_positives = F.col("true_positives")
    misclassified = F.col("false_positives") + F.col("false_negatives")
    return (
        skew_aware_join(counts, thresholds, [RUN, FOLD], "inner")
        .groupBy(RUN, FOLD, "threshold")
        .agg(
            total("positives", where=is_flagged).alias("true_positives"),
            total("negatives", where=is_flagged).alias("false_positives"),
            total("positives", where=~is_flagged).alias("false_negatives"),
            total("negatives", where=~is_flagged).alias("true_negatives"),
        )
        .withColumn(
            "f1", F.try_divide(2 * true_positives, 2 * true_positives + misclassified)
        )
    )


def estimate_auc_and_threshold(
    entries: DataFrame, resolution_bits: int = 10
) -> DataFrame:
    """Estimate each run's AUC and a near-optimal threshold without sorting its distinct scores.

    Scores are bucketed by ``2 ** resolution_bits`` quantiles of the run's *positive-class* scores,
    with one bucket per quantile value and one per interval between them. Each interval holds very
    few positives, which bounds the error of both estimates regardless of class imbalance. The
    F-score is exact for the returned threshold.
    """
    num_quantiles = 2**resolution_bits
    score = F.col("score")
    probs = doubles(i / num_quantiles for i in range(num_quantiles))
    quantiles = materialise(
        estimate_quantiles(
            entries.where(is_business()), [RUN], "score", probs, num_quantiles
        )
    )
    lower_bound = F.col("quantiles")[binary_search_floor(F.col("quantiles"), score)]
    buckets = (
        skew_aware_join(entries.select(RUN, TARGET, score), quantiles, [RUN], "inner")
        .withColumn("mark", lower_bound)
        .groupBy(RUN, "mark", F.signum(score - F.col("mark")))
        .agg(
            F.min(score).alias("threshold"),
            F.count_if(is_business()).alias("positives"),
            F.count_if(~is_business()).alias("negatives"),
        )
    )

    # A run has only about two buckets per quantile, so a single window can compute both metrics.
    run_window = Window.partitionBy(RUN)
    tp, fp = (
        F.sum(col_name).over(run_window.orderBy(F.desc("threshold")))
        for col_name in CLASS_COUNTS
    )
    metric_cols = {
        "f1": f_score(tp / (tp + fp), tp / F.sum("positives").over(run_window)),
        "wins": F.col("negatives") * (tp - F.col("positives") / 2),
    }
    best = F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), "threshold"))
    return (
        buckets.withColumns(metric_cols)
        .groupBy(RUN)
        .agg(*sum_class_counts(), F.sum("wins").alias("wins"), best.alias("best"))
        .where(F.col("negatives") > 0)
        .select(
            RUN,
            (F.col("positives") + F.col("negatives")).alias("entries"),
            "positives",
            (F.col("wins") / F.col("positives") / F.col("negatives")).alias(
                "auc_estimate"
            ),
            "best.threshold",
            F.col("best.f1").alias("f1_estimate"),
        )
    )


def bootstrap_auc_intervals(
    entries: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 2000,
    min_class_size: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Compute each run's exact AUC and a stratified bootstrap confidence interval.

    Each run is aggregated into a few hundred ordered score buckets. Resampling the class counts
    over these buckets, rather than individual entries, keeps its cost independent of run size.
    """

    def quantile_index(col_name: str, running_count: Column) -> Column:
        return int_div(running_count * _BOOTSTRAP_STEPS, F.col(f"{col_name}_total"))

    # A score that crosses a quantile boundary gets its own bucket, so small runs keep full resolution.
    bucket_id = sum(
        quantile_index(name, F.col(f"{name}_before"))
        + quantile_index(name, F.col(f"{name}_before") + F.col(name))
        for name in CLASS_COUNTS
    )
    buckets = (
        with_running_totals(
            count_by_score(entries, [RUN]), [RUN], ["score"], CLASS_COUNTS
        )
        .where(F.least("positives_total", "negatives_total") >= max(min_class_size, 1))
        .groupBy(RUN, bucket_id.alias("stretch"))
        .agg(
            *sum_class_counts(),
            F.sum(
                F.col("positives")
                * (F.col("negatives_before") + F.col("negatives") / 2)
            ).alias("wins"),
        )
    )

    def compute_interval(run_buckets: pa.Table) -> pa.Table:
        run_buckets = run_buckets.sort_by("stretch")
        positives, negatives, concordant_pairs = (
            run_buckets[name].to_numpy() for name in (*CLASS_COUNTS, "wins")
        )
        aucs = _resample_aucs(
            positives,
            negatives,
            concordant_pairs,
            num_resamples,
            np.random.default_rng(seed),
        )
        low, high = np.quantile(
            aucs, [(1 - confidence) / 2, (1 + confidence) / 2]
        ).clip(0, 1)
        return pa.table(
            {
                RUN: run_buckets[RUN][:1],
                "entries": [positives.sum() + negatives.sum()],
                "auc": [
                    concordant_pairs.sum() / (float(positives.sum()) * negatives.sum())
                ],
                "auc_low": [low],
                "auc_high": [high],
            }
        )

    ship_package(entries.sparkSession)
    return buckets.groupBy(RUN).applyInArrow(
        compute_interval,
        f"{RUN} bigint, entries bigint, auc double, auc_low double, auc_high double",
    )


def _resample_aucs(
    positives: np.ndarray,
    negatives: np.ndarray,
    concordant: np.ndarray,
    num_resamples: int,
    rng: np.random.Generator,
) -> np.ndarray:
    concordant_within_bucket = concordant - positives.astype(float) * (
        negatives.cumsum() - negatives
    )
    auc_within_bucket = concordant_within_bucket / np.maximum(
        positives.astype(float) * negatives, 1
    )
    positive_shares, negative_shares = (
        rng.multinomial(counts.sum(), counts / counts.sum(), num_resamples)
        / counts.sum()
        for counts in (positives, negatives)
    )
    negative_shares_below = negative_shares.cumsum(axis=1) - negative_shares * (
        1 - auc_within_bucket
    )
    return (positive_shares * negative_shares_below).sum(axis=1)
