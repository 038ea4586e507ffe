"""Near-duplicate detection with MinHash LSH: banding, signature filtering, exact verification, connected components.

Texts with identical shingle sets are deduplicated first. The remaining LSH buckets are grouped into
*neighbourhoods* by their smallest member (the *leader*), so texts that share many bands are compared once.
Candidate pairs are never materialised as rows: a task compares the texts in one *tile*, a block of bounded
size, and emits only edges that merge components. Signatures are compared first, and the full text is
joined in only for candidates that pass.

Most neighbourhoods fit in one tile. Larger ones are split, with the leader replicated to every tile, which
connects a cluster of near duplicates in linear time. A second round then compares every member outside
the largest component with all other members. It prunes only texts that provably have no match, such as
pages generated from one template that each have too many unique shingles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.llm import minhash
from spendprint.llm.components import connected_components, with_roots
from spendprint.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    deduplicate_by_row_key,
    row_key,
    select_texts,
)
from spendprint.llm.minhash import SIGNATURE_TYPE, MinHashSettings
from spendprint.llm.text_arrays import (
    Ragged,
    iter_bounded_batches,
    sizes_to_bounds,
    map_texts,
    mix64,
    run_bounds,
)
from spendprint.operators.joins import null_safe_join, skew_aware_join

TILE_TEXTS = 1024

# When sizing tiles, a long text counts as one text per this many shingles.
_SHINGLES_PER_TEXT = 1024
_FINGERPRINT = ["n_shingles", "shingle_sum", "mixed_sum"]
_ROUNDING_ERROR = 1e-9


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``, ignoring extra columns.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle size
    has one shingle; a null or blank text has none and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Rows sharing an id are treated as one document, with the edges of all its texts. A row with a null id
    matches nothing: its component is null and it is kept. Empty input produces empty output.
    ``tile_texts`` bounds per-task memory without dropping any matches.
    """
    return _assign_components(docs, settings, tile_texts).drop(ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, deduplicated by id and text."""
    return deduplicate_by_row_key(
        docs, _assign_components(docs, settings, tile_texts).where("kept")
    )


def _assign_components(
    docs: DataFrame, settings: MinHashSettings, tile_texts: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = select_texts(docs).select(row_key().alias(ROW_KEY), TEXT)
    sketches = materialise(_compute_sketches(texts, settings)).withColumn(
        "component", F.col(ROW_KEY)[DOC_ID]
    )
    valid_sketches = sketches.where(
        F.col("component").isNotNull() & (F.col("n_shingles") > 0)
    )

    rows = sketches.select(ROW_KEY, "n_shingles", "component")
    for components in _compute_component_rounds(
        texts, valid_sketches, settings, tile_texts
    ):
        rows = with_roots(rows, "component", components)
    doc_id = F.col(ROW_KEY)[DOC_ID]
    component = F.col("component")
    kept = doc_id.eqNullSafe(component)
    return rows.select(
        ROW_KEY,
        doc_id.alias(DOC_ID),
        "n_shingles",
        component.alias("component_id"),
        kept.alias("kept"),
    )


def _compute_component_rounds(
    texts: DataFrame, sketches: DataFrame, settings: MinHashSettings, tile_texts: int
) -> list[DataFrame]:
    """Return each round's component mapping. A second round merges components if any neighbourhood was split."""
    first_row = F.min_by(F.struct(ROW_KEY, "component", "signature"), ROW_KEY).alias(
        "first"
    )
    representatives = materialise(
        sketches.groupBy(*_FINGERPRINT)
        .agg(first_row, F.count("*").alias("copies"))
        .select(
            *_FINGERPRINT,
            "first.*",
            "copies",
            F.monotonically_increasing_id().alias("member"),
        )
    )
    duplicated = representatives.where(F.col("copies") > 1).select(
        *_FINGERPRINT, F.col("component").alias("linked")
    )
    exact_links = sketches.join(duplicated, _FINGERPRINT).select("component", "linked")

    members = materialise(_build_neighbourhoods(representatives, settings, tile_texts))
    split_members = members.where(F.col("chunks") > 1)
    candidates = materialise(
        _filter_candidate_rows(_assign_leader_tiles(members), settings)
    )
    candidate_keys = (
        candidates.select(ROW_KEY).union(split_members.select(ROW_KEY)).distinct()
    )
    candidate_texts = materialise(
        skew_aware_join(texts, candidate_keys, [ROW_KEY], "inner").distinct()
    )
    components = connected_components(
        _find_confirmed_links(candidates, candidate_texts, settings).union(exact_links)
    )
    if split_members.isEmpty():
        return [components]

    eligible = _prune_by_unique_shingles(
        split_members.drop("chunks"), candidate_texts, settings
    )
    relabelled = materialise(with_roots(eligible, "component", components))
    candidates = _filter_candidate_rows(
        _tiles_across_components(relabelled, tile_texts), settings
    )
    return [
        components,
        connected_components(
            _find_confirmed_links(candidates, candidate_texts, settings)
        ),
    ]


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each text's MinHash signature and shingle-set fingerprint (set size plus a 128-bit hash)."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            sets = minhash.build_shingle_sets(batch[TEXT], settings)
            hash_sums = [
                sets.sums().view(np.int64),
                Ragged(mix64(sets.values), sets.bounds).sums().view(np.int64),
            ]
            signatures = [
                row.tobytes() for row in minhash.compute_signatures(sets, settings)
            ]
            columns = [batch[ROW_KEY], sets.sizes, *hash_sums, signatures]
            yield pa.record_batch(columns, [ROW_KEY, *_FINGERPRINT, "signature"])

    key_type = texts.schema[ROW_KEY].dataType.simpleString()
    fingerprint_ddl = ", ".join(f"{name} long" for name in _FINGERPRINT)
    return texts.mapInArrow(
        sketch_batches, f"{ROW_KEY} {key_type}, {fingerprint_ddl}, signature binary"
    )


def _build_neighbourhoods(
    sketches: DataFrame, settings: MinHashSettings, tile_texts: int
) -> DataFrame:
    """Return one row per text and shared-bucket ``leader``, with that neighbourhood's chunk count in ``chunks``."""
    band_bytes = settings.band_rows * SIGNATURE_TYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    )
    entries = banded.select(bucket.alias("bucket"), "member")
    buckets = entries.groupBy("bucket").agg(
        F.min("member").alias("leader"), F.count("*").alias("size")
    )
    shared = (
        null_safe_join(entries, buckets.where(F.col("size") > 1), ["bucket"])
        .select("leader", "member")
        .distinct()
    )

    members = shared.join(
        sketches.select("member", ROW_KEY, "component", "n_shingles", "signature"),
        "member",
    )
    return null_safe_join(
        members,
        members.groupBy("leader").agg(_chunk_count(tile_texts).alias("chunks")),
        ["leader"],
    )


def _chunk_count(tile_texts: int, counts: Column | bool = True) -> Column:
    """Build an aggregate for the number of tiles a group needs, including only rows where ``counts`` is true."""
    weight = F.when(
        F.lit(counts), F.ceil(F.col("n_shingles") / _SHINGLES_PER_TEXT)
    ).otherwise(0)
    return F.ceil(F.sum(weight) / tile_texts)


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    own_chunk = F.array(F.pmod(F.xxhash64("leader", "member"), F.col("chunks")))
    chunks = F.when(
        F.col("member") == F.col("leader"), F.sequence(F.lit(0), F.col("chunks") - 1)
    ).otherwise(own_chunk)
    return members.withColumn("chunk", F.explode(chunks)).withColumn(
        "tile", F.xxhash64("leader", "chunk")
    )


def _prune_by_unique_shingles(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop members with too many unique shingles (found in no other member) to reach the similarity threshold.

    A text's ``excess`` is its ratio of unique to shared shingles. Two texts can reach similarity
    ``s`` only if their excesses sum to at most ``(1 - s) / s``.
    """
    shingles = map_texts(partial(_build_shingle_lists, settings), "array<long>")
    member_texts = members.select("member", ROW_KEY).distinct().join(texts, ROW_KEY)
    by_shingle = member_texts.select(
        "member", F.explode(shingles).alias("shingle")
    ).groupBy("shingle")
    unique = by_shingle.agg(
        F.min("member").alias("member"), F.count("*").alias("holders")
    ).where("holders = 1")
    n_unique = F.zeroifnull("count")
    excess = F.coalesce(
        F.try_divide(n_unique, F.col("n_shingles") - n_unique), F.lit(math.inf)
    )
    scored = materialise(
        members.join(unique.groupBy("member").count(), "member", "left").withColumn(
            "excess", excess
        )
    )

    min_excess = scored.groupBy("leader").agg(F.min("excess").alias("least_excess"))
    limit = 100 / settings.similarity_percent - 1 + _ROUNDING_ERROR
    eligible = null_safe_join(scored, min_excess, ["leader"]).where(
        F.col("excess") + F.col("least_excess") <= limit
    )
    return eligible.select(*members.columns)


def _build_shingle_lists(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingles, bounds = minhash.build_shingle_sets(texts, settings)
    return Ragged(shingles.view(np.int64), bounds).to_lists()


def _tiles_across_components(members: DataFrame, tile_texts: int) -> DataFrame:
    """Build two-chunk tiles covering every pair in a neighbourhood, except pairs entirely within its ``core``.

    The core is the largest component. Neighbourhoods with the same core mostly overlap, so they are merged.
    """
    sizes = members.groupBy("leader", "component").count()
    cores = sizes.groupBy("leader").agg(
        F.max_by("component", F.struct("count", "component")).alias("core")
    )
    merged = materialise(
        null_safe_join(members, cores, ["leader"]).drop("leader").distinct()
    )

    is_non_core = F.col("component") != F.col("core")
    outer = F.col("outer")
    inner = F.col("inner")
    chunk = F.col("chunk")
    chunk_counts = merged.groupBy("core").agg(
        _chunk_count(tile_texts, is_non_core).alias("outer"),
        _chunk_count(tile_texts, ~is_non_core).alias("inner"),
    )
    id_hash = F.xxhash64("member")
    return (
        null_safe_join(merged, chunk_counts.where(outer > 0), ["core"])
        .withColumn(
            "chunk",
            F.when(is_non_core, F.pmod(id_hash, outer)).otherwise(
                outer + F.pmod(id_hash, inner)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_non_core, outer + inner).otherwise(outer) - 1
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64("core", F.least(chunk, "other"), F.greatest(chunk, "other")),
        )
    )


def _filter_candidate_rows(tiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Keep rows whose signature is similar to another in the same tile."""
    rows = tiles.select("tile", ROW_KEY, "component", "signature")
    return _map_tiles(
        rows, partial(_filter_tile_candidates, settings), rows.schema.simpleString()
    )


def _find_confirmed_links(
    tiles: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    rows = tiles.join(texts, ROW_KEY).select("tile", "component", "signature", TEXT)
    return _map_tiles(
        rows, partial(_confirm_tile_links, settings), "component long, linked long"
    )


def _filter_tile_candidates(
    settings: MinHashSettings, tile: pa.RecordBatch
) -> pa.RecordBatch:
    return tile.filter(
        minhash.has_candidate_match(
            _unpack_signatures(tile), tile["component"].to_numpy(), settings
        )
    )


def _confirm_tile_links(
    settings: MinHashSettings, tile: pa.RecordBatch
) -> pa.RecordBatch:
    parts = [
        minhash.build_shingle_sets(batch[TEXT], settings)
        for batch in iter_bounded_batches([tile])
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    sets = Ragged(
        np.concatenate([part.values for part in parts]), sizes_to_bounds(sizes)
    )
    old_ids = tile["component"].to_numpy()
    new_ids = minhash.merge_components(
        sets, _unpack_signatures(tile), old_ids, settings
    )
    return pa.record_batch(
        {
            "component": old_ids[old_ids != new_ids],
            "linked": new_ids[old_ids != new_ids],
        }
    )


def _unpack_signatures(tile: pa.RecordBatch) -> np.ndarray:
    return (
        Ragged.of_texts(tile["signature"])
        .values.view(SIGNATURE_TYPE)
        .reshape(len(tile), -1)
    )


def _map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile like a grouped map. Most tiles are tiny, so they share Arrow batches."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy()))
        )
        for _, parts in groupby(runs, key=lambda run: run["tile"][0].as_py()):
            if result := func(pa.concat_batches(list(parts))):
                yield result

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )
