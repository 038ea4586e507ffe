"""Split documents into shards of near-equal byte size using histogram sort (Kale and Krishnan, ICPP 1993).

Rows are ordered by a 63-bit key. Each round computes exact byte and row counts below a set of candidate
boundaries, and the next round probes only around the splitters that are still too far from their
targets. Each round reads only the key and size; the full rows are shuffled once, at the end.

Each shard is subdivided into *ranges* of one task each, so even eight shards use the whole cluster.
The histogram already gives the row offset of each range, so assigning slots needs no extra pass.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import require_columns
from spendprint.llm.documents import DOC_ID, TEXT, get_shuffle_partitions, text_or_empty

_KEY_UPPER_BOUND = 2**63 - 1
_ID_BITS = 24
_PROBES_PER_INTERVAL = 64
_PROBES_PER_SPLITTER = 4


class _Histogram(NamedTuple):
    """Ascending key boundaries, with the exact cumulative byte and row counts below each."""

    keys: np.ndarray
    bytes: np.ndarray
    rows: np.ndarray


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to ``docs``, replacing any with the same names.

    A row's size is the UTF-8 byte length of its text plus 1; null text counts as empty. Shards, and the
    slots within each, are numbered consecutively from 0. Each shard boundary deviates from its ideal
    position by at most ``tolerance`` times the shard size, or half the largest row if that is greater.

    Rows are ordered by text hash and then id hash, so identical texts are adjacent and are split only
    where balancing requires it. Rows with the same id and text stay in the same shard, in separate
    slots, even if that causes skew. Shards may be empty if there are few rows.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "shards must be at least 1, and tolerance must not be negative"
        )
    require_columns(docs, [DOC_ID, TEXT], "The document table")
    sized_df = docs.drop("shard", "slot").withColumn(
        "size", F.octet_length(text_or_empty()).cast("long") + 1
    )
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / num_shards)
    weights_df = materialise(sized_df.select(_sort_key().alias("key"), "size"))
    starts = _find_range_boundaries(weights_df, num_shards, ranges_per_shard, tolerance)
    slot_offsets = starts.rows - np.repeat(
        starts.rows[::ranges_per_shard], ranges_per_shard
    )

    keyed_df = sized_df.select(
        F.struct("*").alias("row"), _sort_key().alias("key"), DOC_ID
    )
    partitioned_df = keyed_df.withColumn(
        "range", _interval_index(starts.keys)
    ).repartitionById(len(starts.keys), F.col("range"))
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", DOC_ID)) - 1
    )
    return partitioned_df.select(
        "row.*",
        F.floor(F.col("range") / ranges_per_shard).cast("int").alias("shard"),
        (F.lit(slot_offsets)[F.col("range")] + index_in_range).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet table partitioned by ``shard``."""
    sharded_df = assign_shards(docs, num_shards, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), _ID_BITS + 1), _ID_BITS
    )
    return text_bits + F.pmod(F.xxhash64(DOC_ID), F.lit(2**_ID_BITS - 1))


def _find_range_boundaries(
    weights_df: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> _Histogram:
    """Refine the probes until each range's start boundary is within tolerance or cannot be improved."""
    total_bytes, max_row_bytes = (
        value or 0 for value in weights_df.agg(F.sum("size"), F.max("size")).first()
    )
    num_ranges = num_shards * ranges_per_shard
    targets = np.array(
        [total_bytes * i // num_ranges for i in range(num_ranges)], np.int64
    )
    # Boundaries within a shard only balance tasks, so a looser tolerance is enough.
    max_error = np.full(num_ranges, total_bytes / num_ranges / 4)
    max_error[::ranges_per_shard] = tolerance * total_bytes / num_shards
    max_error = np.maximum(max_error, max_row_bytes / 2)

    probes = _int_linspace(
        0,
        _KEY_UPPER_BOUND,
        num_shards * _PROBES_PER_INTERVAL + num_ranges * _PROBES_PER_SPLITTER,
    )
    while True:
        histogram = _build_cumulative_histogram(weights_df, np.unique(probes))
        above = np.searchsorted(histogram.bytes, targets).clip(min=1)
        below = above - 1
        nearest = np.where(
            targets - histogram.bytes[below] <= histogram.bytes[above] - targets,
            below,
            above,
        )
        lows = histogram.keys[below]
        highs = histogram.keys[above]
        unresolved = (np.abs(histogram.bytes[nearest] - targets) > max_error) & (
            highs - lows > 1
        )
        if not unresolved.any():
            return _Histogram(*(column[nearest] for column in histogram))
        probes = [0, *lows, *highs, _KEY_UPPER_BOUND]
        for (low, high), num_splitters in zip(
            *np.unique(np.c_[lows, highs][unresolved], axis=0, return_counts=True)
        ):
            probes += _int_linspace(
                int(low),
                int(high),
                _PROBES_PER_INTERVAL + int(num_splitters) * _PROBES_PER_SPLITTER,
            )


def _int_linspace(low: int, high: int, steps: int) -> list[int]:
    return [low + (high - low) * step // steps for step in range(steps + 1)]


def _build_cumulative_histogram(
    weights_df: DataFrame, probes: np.ndarray
) -> _Histogram:
    """Build one round's histogram. Boundaries come from each interval's min and max key to skip empty key space."""
    stats_df = weights_df.groupBy(_interval_index(probes)).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    _, min_keys, max_keys, sizes, row_counts = (
        np.array(sorted(stats_df.collect()), np.int64).reshape(-1, 5).T
    )
    keys = np.unique(np.concatenate([[0, _KEY_UPPER_BOUND], min_keys, max_keys + 1]))
    intervals_below = np.searchsorted(max_keys, keys)
    return _Histogram(
        keys,
        *(
            np.concatenate([[0], np.cumsum(totals)])[intervals_below]
            for totals in (sizes, row_counts)
        )
    )


def _interval_index(boundaries: np.ndarray) -> Column:
    """Return the index of the last boundary less than or equal to each row's ``key``."""

    @F.arrow_udf("int")
    def find_interval(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(), side="right") - 1, pa.int32()
        )

    return find_interval("key")
