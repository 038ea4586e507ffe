"""Executor-side routines for the repeated-passage search: anchor-based partitioning and suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the smallest hash
among its q-grams (Roberts et al., Bioinformatics 2004), so equal windows have equal anchors.
Consecutive windows usually share an anchor, and each such run forms a *fragment* of text.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spendprint.llm.text_arrays import (
    Ragged,
    sizes_to_bounds,
    leading_bytes,
    mix64,
    ragged_ranges,
    run_bounds,
)

_INITIAL_GRAM_BYTES = 8
# Buckets are refined in this many batches, each reusing the pointers updated by earlier batches.
_REFINED_BATCHES = 8
_WINDOW_BATCH_SIZE = 2**15
_NO_WINDOW = 0


class Fragments(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count and shared anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def build_anchored_fragments(texts: Ragged, length: int) -> Fragments:
    """Build fragments that cover each window exactly once, in order. Windows never cross text boundaries."""
    gram_bytes = length // 16 * 8 or (length + 1) // 2
    data, ends = texts.values, texts.bounds[1:]
    is_window = np.ones(len(data), bool)
    is_window[
        ragged_ranges(np.maximum(ends - length + 1, texts.bounds[:-1]), ends).values
    ] = False

    batches = [
        Fragments(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        gram_hashes = _gram_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + length - 1], gram_bytes
        )
        anchors = _sliding_minima(gram_hashes, length - gram_bytes + 1) | 1
        anchors[~is_window[start : start + len(anchors)]] = _NO_WINDOW
        runs = run_bounds(anchors)
        valid_runs = np.flatnonzero(anchors[runs[:-1]] != _NO_WINDOW)
        batches.append(
            Fragments(
                start + runs[valid_runs],
                np.diff(runs)[valid_runs],
                mix64(anchors[runs[valid_runs]]),
            )
        )
    return Fragments(*map(np.concatenate, zip(*batches)))


def build_suffix_array(data: np.ndarray, depth: int) -> Ragged:
    """Return the sorted suffixes, one row per bucket. Suffixes in a bucket share at least ``depth`` leading bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their
    leading q-gram, and each points to the end of its bucket. Buckets are then refined recursively by
    sorting on the pointers of the suffixes that follow their common prefix. Pointers are updated
    immediately, so a bucket that references already refined buckets gains their full depth in one
    step. The data is zero-padded at the end.
    """
    grams = leading_bytes(data, slice(None), _INITIAL_GRAM_BYTES).byteswap()
    suffixes = np.argsort(grams)
    bounds = run_bounds(grams[suffixes])
    pointers = np.zeros(len(data) + depth, np.int64)
    prefix_lengths = np.full(len(data) + depth, _INITIAL_GRAM_BYTES)
    pointers[suffixes] = np.repeat(bounds[1:], np.diff(bounds))

    def refine_buckets(indices: np.ndarray, sizes: np.ndarray) -> None:
        while len(
            indices := indices[
                np.repeat(sizes > 1, sizes)
                & (prefix_lengths[suffixes[indices]] < depth)
            ]
        ):
            members = suffixes[indices]
            successors = members + prefix_lengths[members]
            keys = pointers[members] << 32 | pointers[successors]
            prefix_lengths[members] += prefix_lengths[successors]
            order = np.argsort(keys)
            refined_bounds = run_bounds(keys[order])
            suffixes[indices], sizes = members[order], np.diff(refined_bounds)
            pointers[members[order]] = np.repeat(
                indices[refined_bounds[1:] - 1] + 1, sizes
            )

    for start, end in pairwise(
        run_bounds(bounds[:-1] * _REFINED_BATCHES // max(len(data), 1))
    ):
        refine_buckets(
            np.arange(bounds[start], bounds[end]), np.diff(bounds[start : end + 1])
        )
    return Ragged(suffixes, run_bounds(pointers[suffixes]))


def find_repeated_windows(texts: Ragged, length: int) -> Ragged:
    """Return one row of start offsets for each window that occurs more than once, sorted by window.

    Refinement may split suffixes that differ only after ``length`` bytes. They remain adjacent in
    the suffix array, so adjacent buckets with equal windows are merged again.
    """
    remaining = np.repeat(texts.bounds[1:], texts.sizes) - np.arange(len(texts.values))
    suffix_array = build_suffix_array(texts.values, length)
    windows = suffix_array.where(remaining[suffix_array.values] >= length)
    bucket_starts = windows.bounds[:-1][windows.sizes > 0]
    merged_starts = np.delete(
        bucket_starts,
        _find_adjacent_duplicates(texts.values, windows.values[bucket_starts], length),
    )
    sizes = np.diff(merged_starts, append=len(windows.values))
    return Ragged(
        windows.values[np.repeat(sizes > 1, sizes)], sizes_to_bounds(sizes[sizes > 1])
    )


def flag_duplicate_windows(texts: Ragged, owners: np.ndarray, length: int) -> Ragged:
    """Flag each text's windows that also occur under a smaller owner id. Texts must be at least ``length`` bytes."""
    buckets = find_repeated_windows(texts, length)
    text_indices = texts.row_of_values()[buckets.values]
    min_owners = np.repeat(
        np.minimum.reduceat(owners[text_indices], buckets.bounds[:-1]), buckets.sizes
    )
    bounds = sizes_to_bounds(texts.sizes - length + 1)
    is_duplicate = np.zeros(bounds[-1], bool)
    is_duplicate[buckets.values - text_indices * (length - 1)] = (
        owners[text_indices] > min_owners
    )
    return Ragged(is_duplicate, bounds)


def _find_adjacent_duplicates(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices in ``starts`` of windows that are byte-identical to the preceding entry."""
    words = leading_bytes(data, slice(None), length)
    matches = np.arange(1, len(starts))
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        matches = matches[
            words[starts[matches] + offset] == words[starts[matches - 1] + offset]
        ]
    return matches


def _gram_hashes(data: np.ndarray, gram_bytes: int) -> np.ndarray:
    words = mix64(leading_bytes(data, slice(None), gram_bytes))
    count = len(data) - gram_bytes + 1
    hashes = words[:count].copy()
    for offset in range(8, gram_bytes, 8):
        hashes *= 2**32 + 15
        hashes += words[offset : offset + count]
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
