"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and assigned new ids in the same way, halving each text
until one id remains. Ids come from comparing contents, so different texts can never collide.

The corpus is shuffled once, as blocks; later levels shuffle only integers. No comparison spans more
than one block, regardless of text length. Only built-in DataFrame functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    ascii_lower,
    deduplicate_by_row_key,
    row_key,
    get_shuffle_partitions,
    select_texts,
    join_by_row_key,
)
from spendprint.operators.joins import null_safe_join

BLOCK_BYTES = 2048

# Number of hash buckets to sort contents within. An id encodes the bucket and the rank within it.
_BUCKETS = 2**24
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_BLOCKS = 10


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to ``docs``, replacing columns of the same name.

    Texts are duplicates if they are identical after lowercasing A to Z; null is treated as empty. Each
    group keeps its largest id, or a null id if it has no other. Repeated rows each count towards
    ``group_size`` and get the same result. Empty input produces empty output.
    """
    keep_id = F.col("keeper")[DOC_ID]
    results = _build_duplicate_groups(docs, block_bytes).select(
        ROW_KEY,
        keep_id.alias("keep_id"),
        "group_size",
        F.col(ROW_KEY)[DOC_ID].eqNullSafe(keep_id).alias("kept"),
    )
    return join_by_row_key(docs, results)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one full row per duplicate group, from those :func:`find_exact_duplicates` marks as kept."""
    keys_to_keep = (
        compute_content_ids(docs, block_bytes)
        .groupBy("blocks", "name")
        .agg(F.max(ROW_KEY).alias(ROW_KEY))
    )
    return deduplicate_by_row_key(docs, keys_to_keep)


def compute_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``(row_key, copies, blocks, name)``. Texts are equal if and only if ``blocks`` and ``name`` match.

    Summing ``copies`` for a row key gives the number of input rows with that key.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    levels = [materialise(_assign_block_ids(select_texts(docs), block_bytes))]
    max_blocks = levels[0].agg(F.max("blocks")).first()[0] or 0
    finished, blocks_per_id = [], 1
    while blocks_per_id < max_blocks:
        finished.append(levels[-1].where(F.col("blocks") <= blocks_per_id))
        levels.append(
            materialise(
                _assign_ids_via_join(
                    _pair_adjacent_blocks(
                        levels[-1].where(F.col("blocks") > blocks_per_id)
                    )
                )
            )
        )
        blocks_per_id *= 2
    return reduce(DataFrame.unionByName, finished, levels[-1]).select(
        ROW_KEY, "copies", "blocks", "name"
    )


def _build_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    group_keys = ["blocks", "name"]
    content_ids = compute_content_ids(docs, block_bytes)
    groups = content_ids.groupBy(*group_keys).agg(
        F.max(ROW_KEY).alias("keeper"), F.sum("copies").alias("group_size")
    )
    return null_safe_join(
        content_ids.select(ROW_KEY, *group_keys).distinct(), groups, group_keys
    )


def _assign_block_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign block ids by rank within each bucket, using a join for skewed buckets that would overload a task."""
    blocks = _split_into_blocks(texts, block_bytes)
    skewed_buckets = _find_skewed_buckets(
        _split_into_blocks(texts.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    )
    if not skewed_buckets:
        return _assign_ids_by_rank(blocks).drop("content")
    is_skewed = _content_bucket().isin(skewed_buckets)
    return (
        _assign_ids_by_rank(blocks.where(~is_skewed))
        .drop("content")
        .unionByName(_assign_ids_via_join(blocks.where(is_skewed)))
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    num_blocks = F.greatest(F.ceil(F.octet_length(TEXT) / block_bytes), F.lit(1)).cast(
        "int"
    )
    lowercased = texts.select(
        row_key().alias(ROW_KEY),
        num_blocks.alias("blocks"),
        ascii_lower(F.col(TEXT)).cast("binary").alias("bytes"),
    )
    content = F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes)
    return lowercased.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        ROW_KEY,
        "blocks",
        "place",
        F.lit(1).cast("long").alias("copies"),
        content.alias("content"),
    )


def _find_skewed_buckets(sampled_blocks: DataFrame) -> list[int]:
    """Return the buckets larger than an average shuffle partition. There are always fewer of these than partitions.

    The sample only determines which strategy is used to assign a block's id.
    """
    num_partitions = get_shuffle_partitions(sampled_blocks.sparkSession)
    bucket_sizes = (
        sampled_blocks.select(_content_bucket().alias("bucket"))
        .rollup("bucket")
        .count()
    )
    largest_buckets = dict(
        bucket_sizes.orderBy(F.desc("count"), "bucket").limit(num_partitions).collect()
    )
    skew_threshold = max(
        largest_buckets.pop(None, 0) / num_partitions, _MIN_SAMPLED_BLOCKS
    )
    return [bucket for bucket, size in largest_buckets.items() if size > skew_threshold]


def _pair_adjacent_blocks(names: DataFrame) -> DataFrame:
    """Combine each pair of adjacent block ids into one ``content`` struct. An unpaired last id is padded with null."""
    is_left = F.col("place") % 2 == 0
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(~is_left, F.col("name")))
    pairs = names.groupBy(
        ROW_KEY, "blocks", F.shiftright("place", 1).alias("pair")
    ).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.struct(left.alias("left"), right.alias("right")).alias("content"),
    )
    return pairs.withColumnRenamed("pair", "place")


def _assign_ids_via_join(rows: DataFrame) -> DataFrame:
    """Rank only the distinct contents, then join the ids back so that Spark can split hot keys."""
    return rows.join(
        _assign_ids_by_rank(rows.select("content").distinct()), "content"
    ).drop("content")


def _assign_ids_by_rank(rows: DataFrame) -> DataFrame:
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = rank.cast("long") * _BUCKETS + F.col("bucket")
    return (
        rows.withColumn("bucket", _content_bucket())
        .withColumn("name", content_id)
        .drop("bucket")
    )


def _content_bucket() -> Column:
    return F.pmod(F.xxhash64("content"), F.lit(_BUCKETS))
