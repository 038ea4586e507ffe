"""Remove passages that already occur in an earlier document, using partitioned suffix arrays.

Shuffling one row per suffix would cost fifty times the corpus size. Instead, suffixes are assigned to
logical partitions (the ``part`` column) by anchor q-gram (see :mod:`suffix_buckets`), which co-locates
equal windows, and are shuffled as text fragments. Documents are packed into *slabs* of a few megabytes,
and each slab exchanges one row of arrays with each partition. There are two round trips:

1. Slabs send short hashes of their anchors, and partitions classify each anchor's bucket by size.
   A fragment in a singleton bucket cannot be a duplicate, so most text is never sent.
2. Slabs deduplicate and send the remaining fragments. Each partition sorts their suffixes by
   bucket-pointer refinement and flags the windows that also occur under a smaller document id.

To avoid skew, an oversized bucket is distributed over all partitions, window by window. Hashes are
used only for routing; windows are compared by their bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.llm.documents import DOC_ID, TEXT, get_shuffle_partitions, select_texts
from spendprint.llm.suffix_buckets import (
    build_anchored_fragments,
    flag_duplicate_windows,
)
from spendprint.llm.text_arrays import (
    Ragged,
    Tokens,
    iter_bounded_batches,
    sizes_to_bounds,
    ragged_ranges,
    run_bounds,
    ragged_slices,
)

PASSAGE_BYTES = 50
SLAB_BYTES = 4 * 2**20

_SLABS_PER_PARTITION = 4
_SORT_BATCH_BYTES = 2**17
_ALONE, _SHARED, _CROWDED = range(3)
_SKEW_FRACTION = 1 / 16
_MIN_SKEW_COUNT = 256
_MAX_OWNER_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, passage_bytes: int = PASSAGE_BYTES, slab_bytes: int = SLAB_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row of ``docs``, ignoring other columns.

    Texts are treated as UTF-8 bytes, and null as empty. A byte is removed if it lies in a substring of
    ``passage_bytes`` bytes that also occurs in an input document with a smaller id. ``spans`` lists
    the maximal removed ranges as ``start`` and exclusive ``end``. ``kept`` holds the remaining bytes,
    and may be cut in the middle of a multi-byte character.

    Repeats within a single id are not removed, even across rows. A null id is treated as the largest.
    Empty input gives empty output. Task memory is about thirty times the larger of ``slab_bytes`` and the
    longest text; increase ``slab_bytes`` with corpus size to keep the shuffled rows few and large.
    """
    if min(passage_bytes, slab_bytes) < 1:
        raise ValueError("passage_bytes and slab_bytes must be at least 1")
    ship_package(docs.sparkSession)
    packed = select_texts(docs).mapInArrow(
        partial(_pack_slabs, slab_bytes),
        "ids array<long>, sizes array<int>, data binary",
    )
    slabs = materialise(packed.withColumn("slab", F.monotonically_increasing_id()))
    corpus_bytes = (
        slabs.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
        or 0
    )
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    partitions_per_task = math.ceil(
        (corpus_bytes + 1) / (num_tasks * _SLABS_PER_PARTITION * slab_bytes)
    )
    search = _PassageSearch(passage_bytes, num_tasks * partitions_per_task)

    def group_by_partition(rows: DataFrame):
        return rows.repartitionById(num_tasks, F.col("part")).groupBy("part")

    def cogroup_with_slabs(rows: DataFrame):
        return slabs.groupBy("slab").cogroup(rows.groupBy("slab"))

    key_schema = "slab long, part int"
    anchors = slabs.mapInArrow(
        search.count_anchors, f"{key_schema}, anchors array<int>, counts array<int>"
    )
    states = materialise(
        group_by_partition(anchors).applyInArrow(
            _compute_bucket_states, f"{key_schema}, states array<byte>"
        )
    )
    # Wrap bound methods in lambdas: Spark would count ``self`` as a parameter and also pass the grouping key.
    fragments = cogroup_with_slabs(states).applyInArrow(
        lambda slab, responses: search.send_fragments(slab, responses),
        f"{key_schema}, routes array<byte>, owners array<long>, sizes array<int>, data binary",
    )
    flags = group_by_partition(fragments).applyInArrow(
        lambda rows: search.sort_suffixes(rows), f"{key_schema}, seen array<boolean>"
    )
    return cogroup_with_slabs(
        states.unionByName(flags, allowMissingColumns=True)
    ).applyInArrow(
        lambda slab, responses: search.cut_passages(slab, responses),
        f"{DOC_ID} long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


class _CandidateFragments(NamedTuple):
    """A slab's candidate duplicate fragments. ``content`` indexes their distinct ``texts``, sorted by routing key."""

    starts: np.ndarray
    owners: np.ndarray
    content: np.ndarray
    texts: Ragged
    routes: np.ndarray
    first_owners: np.ndarray


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. Responses preserve request order, which each slab can recompute."""

    length: int
    parts: int

    def count_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the fragments per anchor in each slab."""
        for slab in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            anchors = build_anchored_fragments(_unpack_texts(slab), self.length).anchors
            routes, counts = np.unique(self._routes(anchors), return_counts=True)
            yield _build_partition_rows(
                slab,
                routes,
                anchors=routes.astype(np.int32),
                counts=counts.astype(np.int32),
            )

    def send_fragments(self, slab: pa.Table, responses: pa.Table) -> pa.Table:
        """Return a slab's distinct candidate fragments, each with its smallest document id in that slab."""
        candidates = self._suspects(slab, _unpack_texts(slab), responses)
        texts = candidates.texts
        routes = candidates.routes
        rows = _build_partition_rows(
            slab,
            routes,
            routes=routes.astype(np.int8),
            owners=candidates.first_owners,
            sizes=texts.sizes.astype("i4"),
        )
        data = [
            _compress(texts.values[start:end])
            for start, end in pairwise(texts.bounds[run_bounds(routes >> 32)])
        ]
        return pa.table(rows.append_column("data", pa.array(data, pa.binary())))

    def sort_suffixes(self, rows: pa.Table) -> pa.Table:
        """Flag each window in a partition that also occurs under a smaller document id."""
        routes = Ragged.of_lists(rows["routes"])
        owners = Ragged.of_lists(rows["owners"]).values
        text_indices, texts, text_routes, min_owners = _deduplicate_texts(
            _unpack_texts(rows), routes.values, owners
        )
        # Equal windows share a routing key, so small batches of keys can be sorted independently.
        route_bounds = run_bounds(text_routes)
        batch_bounds = route_bounds[
            run_bounds(texts.bounds[route_bounds[:-1]] // _SORT_BATCH_BYTES)
        ]
        batch_flags = [
            flag_duplicate_windows(
                texts.between(start, end), min_owners[start:end], self.length
            )
            for start, end in pairwise(batch_bounds)
        ]
        flags = self._spread(
            np.concatenate([batch.values for batch in batch_flags]),
            texts,
            text_indices,
            owners,
            min_owners,
        )
        flags_by_slab = Ragged(flags.values, flags.bounds[routes.bounds])
        return rows.select(["slab", "part"]).append_column(
            "seen", flags_by_slab.to_lists()
        )

    def cut_passages(self, slab: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the windows flagged as duplicates from a slab's documents."""
        docs = _unpack_texts(slab)
        starts, owners, text_indices, texts, _, min_owners = self._suspects(
            slab, docs, responses
        )
        flags = self._spread(
            _concat_in_partition_order(responses, "seen"),
            texts,
            text_indices,
            owners,
            min_owners,
        )
        window_starts = ragged_ranges(starts, starts + flags.sizes).values[flags.values]
        return _remove_windows(docs, window_starts, self.length).add_column(
            0, DOC_ID, slab["ids"][0].values
        )

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        """Compute routing keys: the partition id in the high 32 bits and hash bits in the low 32."""
        return (hashes % (self.parts << 32)).view(np.int64)

    def _suspects(
        self, slab: pa.Table, docs: Ragged, responses: pa.Table
    ) -> _CandidateFragments:
        starts, window_counts, anchors = build_anchored_fragments(docs, self.length)
        states = _concat_in_partition_order(responses, "states")[
            np.unique(self._routes(anchors), return_inverse=True)[1]
        ]
        is_shared = states == _SHARED
        is_skewed = states == _CROWDED
        skewed_starts = ragged_ranges(
            starts[is_skewed], (starts + window_counts)[is_skewed]
        ).values
        skewed_hashes = Tokens(
            docs.values,
            skewed_starts,
            skewed_starts + self.length,
            np.array([0, len(skewed_starts)]),
        ).hashes()

        ends = (
            np.concatenate([(starts + window_counts - 1)[is_shared], skewed_starts])
            + self.length
        )
        starts = np.concatenate([starts[is_shared], skewed_starts])
        routes = self._routes(
            np.concatenate([anchors[is_shared], skewed_hashes.values])
        )
        doc_ids = slab["ids"][0].values.fill_null(_MAX_OWNER_ID).to_numpy()
        owners = doc_ids[np.searchsorted(docs.bounds, starts, side="right") - 1]
        return _CandidateFragments(
            starts,
            owners,
            *_deduplicate_texts(
                ragged_slices(docs.values, starts, ends), routes, owners
            ),
        )

    def _spread(
        self,
        flags: np.ndarray,
        texts: Ragged,
        text_indices: np.ndarray,
        owners: np.ndarray,
        min_owners: np.ndarray,
    ) -> Ragged:
        """Propagate window flags from distinct texts to all copies. Copies with a larger id are fully flagged."""
        expanded = Ragged(flags, sizes_to_bounds(texts.sizes - self.length + 1)).take(
            text_indices
        )
        return Ragged(
            expanded.values
            | np.repeat(owners > min_owners[text_indices], expanded.sizes),
            expanded.bounds,
        )


def _pack_slabs(
    slab_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, slab_bytes):
        texts, slab_bounds = Ragged.of_texts(batch[TEXT]), np.array([0, len(batch)])
        ids, sizes = (
            Ragged(column, slab_bounds).to_lists()
            for column in (batch[DOC_ID], texts.sizes.astype(np.int32))
        )
        yield pa.record_batch(
            {"ids": ids, "sizes": sizes, "data": [_compress(texts.values)]}
        )


def _compress(data: np.ndarray) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _unpack_texts(rows: pa.Table | pa.RecordBatch) -> Ragged:
    sizes = Ragged.of_lists(rows["sizes"])
    data = [
        pa.decompress(compressed.as_buffer(), size, "zstd")
        for compressed, size in zip(rows["data"], sizes.sums())
    ]
    return Ragged(
        np.frombuffer(b"".join(data), np.uint8), sizes_to_bounds(sizes.values)
    )


def _build_partition_rows(
    slab: pa.Table | pa.RecordBatch, routes: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per partition with its slice of each column. ``routes`` must be sorted ascending."""
    bounds = run_bounds(routes >> 32)
    partition_ids = (routes[bounds[:-1]] >> 32).astype(np.int32)
    list_columns = {
        name: Ragged(values, bounds).to_lists() for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "slab": pa.repeat(slab["slab"][0], len(partition_ids)),
            "part": partition_ids,
            **list_columns,
        }
    )


def _concat_in_partition_order(responses: pa.Table, column: str) -> np.ndarray:
    return Ragged.of_lists(
        responses.select(["part", column]).sort_by("part")[column]
    ).values


def _compute_bucket_states(rows: pa.Table) -> pa.Table:
    anchors = Ragged.of_lists(rows["anchors"])
    bucket_ids = np.unique(anchors.values, return_inverse=True)[1]
    sizes = np.bincount(bucket_ids, Ragged.of_lists(rows["counts"]).values)
    skew_threshold = max(len(sizes) * _SKEW_FRACTION, _MIN_SKEW_COUNT)
    states = np.select(
        [sizes >= skew_threshold, sizes > 1], [_CROWDED, _SHARED], _ALONE
    ).astype(np.int8)
    return rows.select(["slab", "part"]).append_column(
        "states", Ragged(states[bucket_ids], anchors.bounds).to_lists()
    )


def _deduplicate_texts(
    texts: Ragged, routes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, Ragged, np.ndarray, np.ndarray]:
    """Return inverse indices, the distinct texts sorted by routing key, their keys and their smallest owner ids."""
    encoded = texts.to_binary().dictionary_encode()
    codes = encoded.indices.to_numpy()
    count = len(encoded.dictionary)
    text_routes = np.empty(count, routes.dtype)
    min_owners = np.full(count, _MAX_OWNER_ID)
    ranks = np.empty(count, int)
    text_routes[codes] = routes
    np.minimum.at(min_owners, codes, owners)
    order = np.argsort(text_routes, kind="stable")
    ranks[order] = np.arange(count)
    return (
        ranks[codes],
        Ragged.of_texts(encoded.dictionary.take(order)),
        text_routes[order],
        min_owners[order],
    )


def _remove_windows(docs: Ragged, window_starts: np.ndarray, length: int) -> pa.Table:
    window_starts = np.sort(window_starts)
    doc_indices = np.searchsorted(docs.bounds, window_starts, side="right") - 1
    runs = run_bounds(
        np.cumsum(np.diff(window_starts, prepend=0) > length) + doc_indices
    )
    starts = window_starts[runs[:-1]]
    ends = window_starts[runs[1:] - 1] + length
    doc_indices = doc_indices[runs[:-1]]
    span_bounds = np.searchsorted(starts, docs.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - docs.bounds[doc_indices], ends - docs.bounds[doc_indices]],
        ["start", "end"],
    )

    kept_bytes = ragged_slices(
        docs.values, np.append(0, ends), np.append(starts, len(docs.values))
    ).values
    kept_texts = (
        Ragged(kept_bytes, docs.bounds - sizes_to_bounds(ends - starts)[span_bounds])
        .to_binary()
        .cast(pa.binary())
    )
    return pa.table(
        {
            "n_bytes": docs.sizes,
            "spans": Ragged(spans, span_bounds).to_lists(),
            "kept": kept_texts,
        }
    )
