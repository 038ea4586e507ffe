"""Flat NumPy representations of text batches for vectorised tokenisation and hashing.

Ragged arrays are stored as ``values`` and ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.llm.documents import TEXT, text_or_empty

BATCH_BYTES = 2**20

# A token is a run of bytes of the same class. Class 0 marks delimiters.
SPACE_SEPARATED = np.array(
    [chr(byte) not in whitespace for byte in range(256)], np.uint8
)
WORDS_AND_MARKS = SPACE_SEPARATED + np.array(
    [chr(byte) in punctuation for byte in range(256)], np.uint8
)
WORDS_ONLY = WORDS_AND_MARKS % 2

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_BATCH_VALUES = 2**16
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously in a flat array."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row_of_values(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        sums = np.zeros(len(non_empty), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def between(self, start: int, end: int) -> "Ragged":
        """Return a view of the rows from ``start`` to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        return ragged_slices(
            self.values, self.bounds[indices], self.bounds[indices + 1]
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row's values sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return Ragged(values, self.bounds).where(
            _mark_run_boundaries(values, self.bounds)[:-1]
        )

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array from the UTF-8 bytes of each text. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            sizes_to_bounds(sizes),
        )


class Tokens(NamedTuple):
    """Token offsets into ``data`` for a batch of texts. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: np.ndarray) -> "Tokens":
        """Tokenise ``texts``, lowercasing ASCII letters only."""
        data, text_bounds = Ragged.of_texts(pc.ascii_lower(texts))
        classes = byte_classes.take(data)
        boundaries = np.flatnonzero(_mark_run_boundaries(classes, text_bounds))
        token_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[token_runs]
        return cls(
            data,
            starts,
            boundaries[token_runs + 1],
            np.searchsorted(starts, text_bounds),
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash over all bytes of each token, one row per text."""
        chunks = ragged_ranges(
            np.zeros_like(self.starts), (self.ends - self.starts + 7) // 8
        )
        token_indices = chunks.row_of_values()
        offsets = self.starts[token_indices] + 8 * chunks.values
        remaining = self.ends[token_indices] - offsets
        chunk_hashes = mix64(
            mix64(leading_bytes(self.data, offsets, remaining))
            + remaining.astype(np.uint64) * _GOLDEN
        )
        prefix_sums = np.cumsum(chunk_hashes)[chunks.bounds[1:] - 1]
        return Ragged(np.diff(prefix_sums, prepend=np.uint64(0)), self.bounds)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the text column in size-bounded batches. Null text is treated as empty."""

    @F.arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[TEXT])
                for batch in iter_bounded_batches([pa.record_batch({TEXT: texts})])
            ]
        )

    return apply_in_batches(text_or_empty())


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of text, excluding its last row."""
    for batch in batches:
        offsets = sizes_to_bounds(
            pc.binary_length(batch[TEXT]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_bounds(offsets // max_bytes)):
            yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    return np.flatnonzero(_mark_run_boundaries(values, [0, len(values)]))


def ragged_ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one row containing ``range(start, end)`` for each start/end pair."""
    bounds = sizes_to_bounds(ends - starts)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts), bounds
    )


def ragged_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one row containing ``values[start:end]`` for each start/end pair."""
    bounds = sizes_to_bounds(ends - starts)
    result = np.empty(bounds[-1], values.dtype)
    for low, high in pairwise(run_bounds(bounds[:-1] // _BATCH_VALUES)):
        result[bounds[low] : bounds[high]] = values.take(
            ragged_ranges(starts[low:high], ends[low:high]).values
        )
    return Ragged(result, bounds)


def leading_bytes(
    data: np.ndarray, offsets: np.ndarray | slice, count: np.ndarray | int
) -> np.ndarray:
    """Read ``count`` bytes (at most 8) at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=(1,))[offsets]
        & _LOW_BYTE_MASKS[np.minimum(count, 8)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(tokens: Ragged, width: int) -> Ragged:
    """Hash each text's n-grams of ``width`` token hashes. A shorter text yields one hash; an empty text yields none."""
    remaining = np.repeat(tokens.bounds[1:], tokens.sizes) - np.arange(
        len(tokens.values)
    )
    hashes = tokens.values
    for offset in range(1, width):
        hashes = mix64(hashes) + np.roll(tokens.values, -offset) * (remaining > offset)
    return Ragged(mix64(hashes), tokens.bounds).where(
        remaining >= np.repeat(tokens.sizes.clip(max=width), tokens.sizes)
    )


def _mark_run_boundaries(
    values: np.ndarray, bounds: np.ndarray | list[int]
) -> np.ndarray:
    """Return a mask of length ``len(values) + 1`` that is true at ``bounds`` and wherever the value changes."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[bounds] = True
    return is_boundary
