"""Data quality checks on raw payments: invalid rows, nulls, skew, duplicates, label conflicts and leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.columns import (
    AMOUNT,
    BANK,
    CARD,
    CATEGORY,
    PAYMENT_COLUMNS,
    TARGET,
    TIME,
)
from spendprint.functions.arithmetic import total
from spendprint.functions.constants import both_targets
from spendprint.functions.payments import is_business
from spendprint.operators.grids import build_grid

VALID_VERDICT = "ok"
CATEGORICAL_ATTRIBUTES = (
    CATEGORY,
    "channel",
    "country",
    BANK,
    "tokenized",
    "is_recurring",
)


def verdict() -> Column:
    """Return a payment's first validation failure, or ``VALID_VERDICT``. Refunds and zero amounts are valid."""
    return (
        F.when(
            F.col(CARD).isNull() | (F.trim(F.col(CARD).cast("string")) == ""),
            "missing_card",
        )
        .when(F.col(TIME).isNull(), "missing_time")
        .when(F.col(AMOUNT).isNull(), "missing_amount")
        .when(F.col(CATEGORY).cast("string").rlike(r"\A[0-9]{4}\z"), VALID_VERDICT)
        .otherwise("bad_mcc")
        .alias("verdict")
    )


def summarise_validation_results(validated_payments: DataFrame) -> DataFrame:
    """Compute the payment count, distinct card count and total spend per target and verdict."""
    return validated_payments.groupBy(TARGET, "verdict").agg(
        F.count("*").alias("tx_count"),
        F.count_distinct(CARD).alias("cards"),
        total(AMOUNT).alias("amount_sum"),
    )


def compute_column_stats(
    payments: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """Compute the null count, distinct count and top value frequency per column and payment file."""
    # Placeholder rows ensure that an empty file is still reported.
    placeholders = build_grid(
        payments.sparkSession, target=both_targets(), column_name=columns
    )
    is_null = F.col("value").isNull()
    return (
        _unpivot_as_strings(payments, [TARGET], columns, "column_name", "value")
        .groupBy(TARGET, "column_name", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(TARGET, "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", where=is_null).alias("null_count"),
            F.count("value").alias("distinct_values"),
            F.zeroifnull(F.max(F.when(~is_null, F.col("count")))).alias("top_count"),
        )
    )


def summarise_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Report the excess rows and spend for each card with duplicate payments.

    Rows are duplicates when all required columns match, regardless of source file.
    """
    duplicate_count = F.col("count") - 1
    return (
        payments.groupBy(*PAYMENT_COLUMNS)
        .count()
        .groupBy(CARD)
        .agg(
            F.sum("count").alias("tx_count"),
            F.count_if(duplicate_count > 0).alias("repeated_payments"),
            F.sum(duplicate_count).alias("surplus_rows"),
            total(duplicate_count * F.col(AMOUNT)).alias("surplus_amount"),
            (F.sum(duplicate_count) / F.sum("count")).alias("surplus_share"),
        )
        .where(F.col("surplus_rows") > 0)
    )


def find_label_conflicts(payments: DataFrame) -> DataFrame:
    """Return cards that appear in both files, with their profile label and their majority label."""
    is_time_null = F.col(TIME).isNull()
    conflicts = (
        payments.where(F.col(CARD).isNotNull())
        .groupBy(CARD)
        .agg(
            F.count_if(is_business()).alias("business_rows"),
            F.count_if(~is_business()).alias("consumer_rows"),
            F.min(F.when(is_business(), F.col(TIME))).alias("first_business"),
            F.min(F.when(~is_business(), F.col(TIME))).alias("first_consumer"),
            F.max(F.when(is_time_null, F.col(TARGET))).alias("untimed_target"),
        )
        .where((F.col("business_rows") > 0) & (F.col("consumer_rows") > 0))
    )
    business_is_first = F.col("first_business") <= F.col("first_consumer")
    return conflicts.withColumns(
        {
            TARGET: F.coalesce("untimed_target", business_is_first.cast("tinyint")),
            "majority_target": (F.col("business_rows") >= F.col("consumer_rows")).cast(
                "tinyint"
            ),
        }
    ).drop("untimed_target")


def compute_attribute_purity(
    payments: DataFrame, attributes: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Compute the class distribution of each raw attribute value. Single-class values indicate target leakage."""
    has_card = F.col(CARD).isNotNull()
    business_rows = F.col("business_rows")
    consumer_rows = F.col("consumer_rows")
    return (
        _unpivot_as_strings(
            payments, [TARGET, CARD], attributes, "attribute", "attribute_value"
        )
        .groupBy("attribute", "attribute_value", TARGET, CARD)
        .count()
        .groupBy("attribute", "attribute_value")
        .agg(
            total("count", where=is_business()).alias("business_rows"),
            total("count", where=~is_business()).alias("consumer_rows"),
            F.count_if(has_card & is_business()).alias("business_cards"),
            F.count_if(has_card & ~is_business()).alias("consumer_cards"),
        )
        .withColumns(
            {
                "business_share": business_rows / (business_rows + consumer_rows),
                "single_class": (business_rows == 0) | (consumer_rows == 0),
            }
        )
    )


def _unpivot_as_strings(
    df: DataFrame,
    id_cols: Sequence[str],
    unpivot_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    string_cols = [F.col(name).cast("string").alias(name) for name in unpivot_cols]
    return df.unpivot(list(id_cols), string_cols, name_col, value_col)
