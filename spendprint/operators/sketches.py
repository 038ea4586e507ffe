"""Approximate aggregations using mergeable sketches of fixed size, regardless of card or category volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.columns import AMOUNT, CARD, CATEGORY, MERCHANT, TARGET, TIME
from spendprint.functions.arithmetic import binary_search_floor, total
from spendprint.functions.clock import month_start
from spendprint.functions.constants import doubles
from spendprint.operators.ordering import preceding_rows_window

# Sketch counters per potential heavy hitter. The frequent-items sketch has an error below
# 3.5 * rows / counters, which is less than a quarter of the reporting threshold.
_COUNTERS_PER_HEAVY_HITTER = 16
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Bucket input partitions for two-stage aggregation, so no single task merges every partition's sketch."""
    return F.spark_partition_id() % _MERGE_BUCKETS


def _hll_sketch(col_name: str, precision: int) -> Column:
    # Hash first so that nulls and empty strings each count as a distinct value.
    return F.hll_sketch_agg(F.xxhash64(col_name), precision)


def estimate_card_diversity(payments: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct merchants and categories per card, with standard error ``1.04 / sqrt(2 ** precision)``."""
    return payments.groupBy(CARD).agg(
        F.count("*").alias("tx_count"),
        F.hll_sketch_estimate(_hll_sketch(MERCHANT, precision)).alias(
            "merchant_estimate"
        ),
        F.hll_sketch_estimate(_hll_sketch(CATEGORY, precision)).alias("mcc_estimate"),
    )


def estimate_distinct_cards(payments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct cards per class and category, by month and overall (period ``all``).

    The overall estimate is the union of the monthly sketches, so payments are scanned only once.
    """
    monthly_sketches = (
        payments.where(F.col(CARD).isNotNull() & F.col(TIME).isNotNull())
        .withColumn("lane", _merge_bucket())
        .groupBy(TARGET, CATEGORY, month_start(TIME).alias("month"), "lane")
        .agg(
            F.count("*").alias("tx_count"), _hll_sketch(CARD, precision).alias("cards")
        )
    )
    year_month = F.substring_index(F.col("month").cast("string"), "-", 2)
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(year_month, F.lit("all")))
        )
        .groupBy(TARGET, CATEGORY, "period")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("card_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Column,
    accuracy: int,
) -> DataFrame:
    """Return ``(*group_cols, size, quantiles)``: each group's value count and approximate quantiles at ``probs``.

    The relative rank error is at most ``1 / accuracy``. Each merge bucket reduces its sketch to evenly spaced
    quantile points, so a group sorts only those points, weighted by the number of values each represents.
    """
    max_points, size = 2 * accuracy, F.col("size")
    sketch = F.percentile_approx(
        value_col,
        doubles((i + 0.5) / max_points for i in range(max_points)),
        2 * max_points,
    )
    by_bucket = (
        df.dropna(subset=value_col)
        .withColumn("lane", _merge_bucket())
        .groupBy(*group_cols, "lane")
    )
    buckets = by_bucket.agg(F.count("*").alias("size"), sketch.alias("marks"))

    # A bucket with fewer than max_points values needs only one point per value.
    n = F.least(size, F.lit(max_points))
    samples = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.col("marks")[F.floor((i - 0.5) * max_points / n)],
    )
    points = buckets.select(
        *group_cols,
        size,
        (size / n).alias("weight"),
        F.posexplode(samples).alias("place", "mark"),
    )
    summaries = (
        points.withColumn(
            "below",
            F.zeroifnull(
                F.sum("weight").over(preceding_rows_window(group_cols, ["mark"]))
            ),
        )
        .groupBy(*group_cols)
        .agg(
            total("size", where=F.col("place") == 0).alias("size"),
            F.sort_array(F.collect_list("below")).alias("below"),
            F.sort_array(F.collect_list("mark")).alias("marks"),
        )
    )
    quantiles = F.transform(
        probs, lambda p: F.col("marks")[binary_search_floor(F.col("below"), p * size)]
    )
    return summaries.select(*group_cols, size, quantiles.alias("quantiles"))


def estimate_amount_quantiles(
    payments: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate amount percentiles per class and category, with relative rank error at most ``1 / accuracy``."""
    group_cols = [TARGET, CATEGORY]
    probs = doubles(percentile / 100 for percentile in percentiles)
    return estimate_quantiles(payments, group_cols, AMOUNT, probs, accuracy).select(
        *group_cols,
        F.col("size").alias("tx_count"),
        *(
            F.col("quantiles")[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(payments: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find cards and merchants that account for at least ``1 / inverse_support`` of all payments.

    Uses a single scan and no shuffle by key. The result includes every key that meets the
    threshold and none below half of it.
    """
    num_candidates = 2 * inverse_support
    num_counters = _COUNTERS_PER_HEAVY_HITTER * inverse_support
    keys = {"card": CARD, "merchant": MERCHANT}
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {num_counters}) AS {kind}"
        for kind, name in keys.items()
    ]
    top_k_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({kind}, {num_counters}), {num_candidates}) AS {kind}"
        for kind in keys
    ]
    return (
        payments.withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(F.count("*").alias("payments"), *map(F.expr, sketch_exprs))
        # Sketches cannot be combined over zero rows. Group by a literal so empty input yields no group.
        .groupBy(F.lit("all lanes"))
        .agg(F.sum("payments").alias("total_rows"), *map(F.expr, top_k_exprs))
        .unpivot("total_rows", list(keys), "kind", "candidates")
        .select(
            "kind", F.inline("candidates").alias("subject", "tx_estimate"), "total_rows"
        )
        .where(
            F.col("subject").isNotNull()
            & (F.col("tx_estimate") >= 0.75 * F.col("total_rows") / inverse_support)
        )
    )
