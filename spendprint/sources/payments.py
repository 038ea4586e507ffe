"""Read business and consumer payments into one DataFrame, labelled by source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.columns import (
    BUSINESS,
    CARD,
    CATEGORY,
    CONSUMER,
    MERCHANT,
    PAYMENT_COLUMNS,
    TARGET,
    TIME,
    require_columns,
)
from spendprint.errors import SchemaError
from spendprint.sources import files

# Keys are string identifiers even when a file stores them as numbers, and flags may be stored as 0/1.
_STANDARD_TYPES = {
    CARD: "string",
    CATEGORY: "string",
    MERCHANT: "string",
    TIME: "timestamp_ntz",
    "tokenized": "boolean",
    "is_recurring": "boolean",
}


def read_payments(
    spark: SparkSession,
    business_path: str,
    consumer_path: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read both Parquet inputs and combine them with :func:`build_labelled_payments`."""
    return build_labelled_payments(
        files.read_table(spark, business_path, "business payments"),
        files.read_table(spark, consumer_path, "consumer payments"),
        extra_columns,
    )


def build_labelled_payments(
    business: DataFrame, consumer: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union both inputs, returning the required columns cast to standard types, ``extra_columns`` and the target.

    Supports batch and streaming DataFrames. The amount column keeps its original numeric type.
    """
    column_names = [*PAYMENT_COLUMNS, *extra_columns]
    _require_columns_in_both(business, consumer, column_names)
    columns = [
        (
            F.col(name).cast(_STANDARD_TYPES[name]).alias(name)
            if name in _STANDARD_TYPES
            else name
        )
        for name in column_names
    ]
    return _label_and_union(business.select(columns), consumer.select(columns))


def union_raw_payments(business: DataFrame, consumer: DataFrame) -> DataFrame:
    """Union both inputs with all their columns, without casting, and add the target.

    Raises ``SchemaError`` if a required column's type differs between the inputs, since the union
    would silently coerce the values on one side.
    """
    _require_columns_in_both(business, consumer, PAYMENT_COLUMNS)
    business_types = dict(business.dtypes)
    consumer_types = dict(consumer.dtypes)
    conflicts = [
        f"{name} ({business_types[name]} and {consumer_types[name]})"
        for name in PAYMENT_COLUMNS
        if business_types[name] != consumer_types[name]
    ]
    if conflicts:
        raise SchemaError(
            f"Business and consumer payments differ in type: {', '.join(conflicts)}"
        )
    return _label_and_union(business, consumer)


def _require_columns_in_both(
    business: DataFrame, consumer: DataFrame, column_names: Sequence[str]
) -> None:
    require_columns(business, column_names, "The business payment file")
    require_columns(consumer, column_names, "The consumer payment file")


def _label_and_union(business: DataFrame, consumer: DataFrame) -> DataFrame:
    return business.withColumn(TARGET, F.lit(BUSINESS).cast("tinyint")).unionByName(
        consumer.withColumn(TARGET, F.lit(CONSUMER).cast("tinyint")),
        allowMissingColumns=True,
    )
