"""Dimension grids for reports that must include combinations with no data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_grid(spark: SparkSession, **dimensions: Iterable | Column) -> DataFrame:
    """Build the Cartesian product of ``dimensions``. Each may be an array column derived from earlier ones."""
    grid = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        grid = grid.withColumn(
            name,
            F.explode(values if isinstance(values, Column) else F.lit(list(values))),
        )
    return grid
