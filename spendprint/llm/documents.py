"""Shared helpers for corpus operators: the document columns and joins back to the input rows.

Ids may be null or duplicated, so operators identify rows by a *row key*: the id plus a hash of the
text. The key depends only on the row's contents, so it is stable across task retries.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.columns import require_columns

DOC_ID = "doc_id"
TEXT = "text"
ROW_KEY = "row_key"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the id, cast to long, and the text, replacing null text with an empty string."""
    require_columns(docs, [DOC_ID, TEXT], "The document table")
    return docs.select(
        F.col(DOC_ID).cast("long").alias(DOC_ID), text_or_empty().alias(TEXT)
    )


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def row_key() -> Column:
    """Build a non-null key that is equal for rows with the same id and text."""
    return F.struct(
        F.col(DOC_ID).cast("long").alias(DOC_ID),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(row, row_key)``. Nesting the input in a struct avoids name collisions with operator columns."""
    return docs.select(F.struct("*").alias("row"), row_key().alias(ROW_KEY))


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (one row per row key) onto ``docs``, replacing columns of the same name."""
    result_cols = results.drop(ROW_KEY).columns
    return (
        wrap_with_row_key(docs.drop(*result_cols))
        .join(results, ROW_KEY, "left")
        .select("row.*", *result_cols)
    )


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per row key in ``keys``: the one whose non-text columns sort first as JSON."""
    row = F.col("row")
    tie_breaker = F.to_json(row.dropFields(TEXT))
    deduplicated = (
        wrap_with_row_key(docs)
        .groupBy(ROW_KEY)
        .agg(F.min_by(row, tie_breaker).alias("row"))
    )
    return deduplicated.join(keys.select(ROW_KEY), ROW_KEY, "left_semi").select("row.*")


def sample_ids(df: DataFrame, max_ids: int, seed: int) -> DataFrame:
    """Sample up to ``max_ids`` distinct ids from ``df`` by hash, so the result is independent of partitioning."""
    ids = df.select(F.col(DOC_ID).cast("long").alias(DOC_ID)).dropna().distinct()
    return ids.orderBy(F.xxhash64(F.lit(seed), DOC_ID), DOC_ID).limit(max_ids)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
