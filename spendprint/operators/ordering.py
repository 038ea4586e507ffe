"""Running totals and row numbers within groups that are too large for one task.

A window function processes each group on a single task. Here the rows are first range-partitioned
into ordered *slices* of similar size, so that a large group spans many of them. The window then runs
within each slice, and the group's totals from earlier slices are added as offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendprint.cluster import materialise

SLICE = "_slice"
_PIECE = "_piece"

Order = Sequence[Column | str]


def assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order
) -> DataFrame:
    """Add ``SLICE``, a range partition ID that is non-decreasing in ``group_cols`` and ``order_cols``.

    Spark resamples the range boundaries on every evaluation, so use the result once or materialise it.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        SLICE, F.spark_partition_id()
    )


def preceding_rows_window(group_cols: Sequence[str], order_cols: Order) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    sum_cols: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group. Null keys form their own group.

    Every column ``x`` in ``sum_cols`` gets ``x_before``, its sum over the preceding rows, and
    ``x_total``, its sum over the group. Every ``x`` in ``maxima`` gets ``x_before``, its maximum
    over the preceding rows. Rows that tie on ``order_cols`` share a slice, so pre-aggregate
    frequent ties or add a tie-breaker to avoid skew.
    """
    sliced = materialise(assign_slices(df, group_cols, order_cols))
    join_key = F.struct(SLICE, *group_cols).alias(_PIECE)
    # Only groups that cross a slice boundary need offsets, so this broadcasts at most two rows per slice.
    offsets = F.broadcast(
        _compute_slice_offsets(sliced, group_cols, join_key, sum_cols, maxima)
    )

    preceding_window = preceding_rows_window([SLICE, *group_cols], order_cols)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_cols = []
    for name in sum_cols:
        preceding_sum = F.zeroifnull(F.sum(name).over(preceding_window)) + F.zeroifnull(
            F.col(f"_carried_{name}")
        )
        running_cols.append(preceding_sum.alias(f"{name}_before"))
        running_cols.append(
            F.coalesce(f"_total_{name}", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
        )
    for name in maxima:
        running_cols.append(
            F.greatest(F.max(name).over(preceding_window), f"_carried_{name}").alias(
                f"{name}_before"
            )
        )
    # Assign one slice per task; hash partitioning on the slice ID would give some tasks several.
    num_partitions = max(
        sliced.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    by_slice = sliced.repartitionById(num_partitions, F.col(SLICE))
    return (
        by_slice.select("*", join_key)
        .join(offsets, _PIECE, "left")
        .select(*df.columns, *running_cols)
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    counted = with_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_cols, ["_row"], maxima
    )
    return counted.withColumns(
        {"position": F.col("_row_before") + 1, "group_size": F.col("_row_total")}
    ).drop("_row", "_row_before", "_row_total")


def _compute_slice_offsets(
    sliced: DataFrame,
    group_cols: Sequence[str],
    join_key: Column,
    sum_cols: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    slice_aggregates = sliced.groupBy(SLICE, *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in maxima),
    )
    preceding_window = preceding_rows_window(group_cols, [SLICE])
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_aggregates.select(
        join_key,
        F.count("*").over(full_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in sum_cols),
        *(
            F.max(name).over(preceding_window).alias(f"_carried_{name}")
            for name in maxima
        ),
    ).where(F.col("_slices") > 1)
