"""Null-safe joins and utilities for handling data skew caused by hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spendprint.functions.arithmetic import total

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_MOST_LISTED_KEYS = 32
_BYTES_PER_FIELD = 16
_FILTER_WORDS = 2**20
_SALT = "_salt"
_NUM_SALTS = "_salts"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality. The key columns appear once, taken from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup`` without shuffling ``rows``, allowing false positives.

    The lookup keys are broadcast as a hash bitmap whose size is bounded regardless of the key count.
    Any other key that collides in the bitmap also keeps all of its rows.
    """
    key_hash = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = lookup.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.getbit("_bits", bit) == 1),
        "left_semi",
    )


def route_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    Both must compute the same result. ``ordinary`` may process a whole key in one task, which is cheapest;
    ``hot`` must not. A small set of hot keys is inlined as literal filters to allow predicate pushdown.
    """
    hot_keys = _find_hot_keys(rows, keys, hot_key_rows)
    if not hot_keys:
        return ordinary(rows)
    if len(hot_keys) <= _MOST_LISTED_KEYS:
        predicates = (
            reduce(and_, (F.col(key).eqNullSafe(row[key]) for key in keys))
            for row in hot_keys.to_pylist()
        )
        is_hot = reduce(or_, predicates)
        return ordinary(rows.where(~is_hot)).unionByName(hot(rows.where(is_hot)))
    hot_keys_df = _broadcast_hot_keys(hot_keys, rows, keys)
    return ordinary(null_safe_join(rows, hot_keys_df, keys, "left_anti")).unionByName(
        hot(null_safe_join(rows, hot_keys_df, keys, "left_semi"))
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a left or inner :func:`null_safe_join` where ``facts`` may be heavily skewed on the join keys.

    The dimension is scanned to estimate its size, so it should be stored or materialised. A small dimension
    is broadcast. Otherwise hot keys are salted: their fact rows are spread over as many tasks as needed,
    and their dimension rows are replicated for each salt.
    """
    if _estimate_table_bytes(dimension) <= broadcast_bytes:
        return null_safe_join(facts, F.broadcast(dimension), keys, how)
    hot_keys = _find_hot_keys(facts, keys, hot_key_rows)
    if not hot_keys:
        return null_safe_join(facts, dimension, keys, how)

    hot_keys_df = _broadcast_hot_keys(hot_keys, facts, keys)
    num_salts = F.coalesce(_NUM_SALTS, F.lit(1))
    salted_facts = null_safe_join(facts, hot_keys_df, keys, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    )
    salted_dim = null_safe_join(dimension, hot_keys_df, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_facts.drop(_NUM_SALTS), salted_dim.drop(_NUM_SALTS), [*keys, _SALT], how
    ).drop(_SALT)


def _estimate_table_bytes(rows: DataFrame) -> int:
    return rows.agg(total(_estimate_value_bytes(F.struct("*"), rows.schema))).first()[0]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    overhead = F.lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            overhead,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            ),
            overhead,
        )
    return (
        overhead + F.zeroifnull(F.octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else overhead
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], hot_key_rows: int) -> pa.Table:
    """Return the keys with more than about ``hot_key_rows`` rows, and the number of salts each needs.

    Counts are estimated from a sample, which affects only how rows are routed, never whether they are included.
    Only the ``MAX_HOT_KEYS`` largest keys are returned, so any other key holds a negligible share of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    salt_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * hot_key_rows)).alias(_NUM_SALTS))
    )
    return (
        salt_counts.where(F.col(_NUM_SALTS) > 1)
        .orderBy(F.desc(_NUM_SALTS))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def _broadcast_hot_keys(
    hot_keys: pa.Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    schema = rows.select(*keys).schema.toNullable().add(_NUM_SALTS, "long")
    return F.broadcast(rows.sparkSession.createDataFrame(hot_keys, schema))
