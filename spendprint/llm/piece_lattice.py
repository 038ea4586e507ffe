"""N-best text segmentation using forward Viterbi and backward A* search (Nagata, COLING 1994).

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices, and the forward
pass runs once over the distinct words in a batch. It gives the exact best score of every prefix.
With these scores as the heuristic, A* completes paths strictly in score order.

A path's *loss* is its score gap to the best path. The N best paths of a text deviate from the best one
only in the N - 1 words whose second-best segmentation has the lowest loss, so the search skips all other words.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendprint.llm.piece_vocabulary import SPACE, Vocabulary
from spendprint.llm.text_arrays import Ragged, sizes_to_bounds, run_bounds


class Edit(NamedTuple):
    """Replacement ``ids`` for the pieces in ``[start, end)`` of the best segmentation."""

    start: int
    end: int
    ids: list[int]


class Alternative(NamedTuple):
    """An alternative segmentation, stored as its score and ordered per-word edits to the best segmentation."""

    score: float
    edits: list[Edit]


class Segmentations(NamedTuple):
    """For each text, the best segmentation's piece ids and total score, plus ranked alternatives."""

    ids: Ragged
    scores: np.ndarray
    alternatives: list[list[Alternative]]


def find_best_segmentations(
    texts: pa.Array, vocabulary: Vocabulary, n_best: int
) -> Segmentations:
    """Return the top ``n_best`` segmentations of each text, or all of them if fewer exist."""
    distinct_words, words = _index_words(texts)
    lattice = _Lattice(distinct_words, vocabulary)
    best = lattice.best_ids.take(words.values)
    scores = Ragged(lattice.best_scores[words.values], words.bounds).sums()
    second_best_losses = lattice.cheapest_detours[words.values]

    def find_alternatives(score: float, start: int, end: int) -> list[Alternative]:
        positions = start + np.sort(
            np.argsort(second_best_losses[start:end], kind="stable")[: n_best - 1]
        )
        spans = (best.bounds[positions[:, None] + [0, 1]] - best.bounds[start]).tolist()
        (_, top_path), *other_paths = islice(
            lattice.paths(words.values[positions].tolist()), n_best
        )
        return [
            Alternative(
                score - loss,
                [
                    Edit(*span, ids)
                    for span, ids, old in zip(spans, path, top_path)
                    if ids != old
                ],
            )
            for loss, path in other_paths
        ]

    alternatives = map(
        find_alternatives, scores.tolist(), words.bounds[:-1], words.bounds[1:]
    )
    return Segmentations(
        Ragged(best.values, best.bounds[words.bounds]), scores, list(alternatives)
    )


def _index_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Dictionary-encode words, returning the distinct words (with leading spaces) and each text's word indices."""
    data, bounds = Ragged.of_texts(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    encoded = Ragged(data, word_bounds).to_binary().dictionary_encode()
    return Ragged.of_texts(encoded.dictionary), Ragged(
        encoded.indices.to_numpy(), np.searchsorted(word_bounds, bounds)
    )


class _Lattice:
    """Lattices for a batch of words. Node ``n`` follows the ``n``-th byte, and every word starts at node 0."""

    def __init__(self, words: Ragged, vocabulary: Vocabulary) -> None:
        starts, ends, ids = vocabulary.occurrences(words)
        offset_in_word = np.arange(len(words.values)) - np.repeat(
            words.bounds[:-1], words.sizes
        )
        offset_in_word = offset_in_word.astype(
            np.min_scalar_type(offset_in_word.max(initial=0))
        )
        by_end = np.argsort(ends, kind="stable")
        starts = starts[by_end]
        ends = ends[by_end]
        self._ids = ids[by_end].astype(np.int32)
        self._starts = starts * (offset_in_word[starts] > 0)
        self._edge_bounds = sizes_to_bounds(
            np.bincount(ends, minlength=len(words.values) + 1)
        )
        self._last_nodes = words.bounds[1:]

        scores = vocabulary.edge_scores(words, starts, ends, self._ids)
        forward = _compute_forward_scores(
            self._starts, ends, scores, offset_in_word[ends - 1], len(words.values) + 1
        )
        self._losses = forward[ends] - (forward[self._starts] + scores)
        self.best_scores = forward[self._last_nodes]

        # Break ties between incoming edges in favour of the longest piece, which is listed last.
        best_edges = np.zeros(len(forward), np.int64)
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        np.maximum.at(best_edges, ends[zero_loss_edges], zero_loss_edges)
        other_losses = self._losses.copy()
        second_best_losses = np.full(len(forward), np.inf)
        other_losses[best_edges[ends[zero_loss_edges]]] = np.inf
        np.minimum.at(second_best_losses, ends, other_losses)

        path = self._best_path_nodes(best_edges)
        self.best_ids = Ragged(
            self._ids[best_edges[path]],
            np.searchsorted(path, words.bounds, side="right"),
        )
        self.cheapest_detours = np.minimum.reduceat(
            second_best_losses[path], self.best_ids.bounds[:-1]
        )

    def paths(self, word_ids: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a sequence of words, best first, as ``(loss, piece ids per word)``.

        Each hypothesis is a path suffix. Its score plus the forward score at its first node is its best
        achievable total, so the priority queue is ordered by the loss of that total. Ties are broken in
        LIFO order, which completes a path before exploring others with the same loss.
        """
        tiebreaker = count(step=-1)
        queue = [(0.0, next(tiebreaker), len(word_ids), 0, None)]
        while queue:
            loss, _, position, node, suffix = heapq.heappop(queue)
            if node == 0:
                if position == 0:
                    yield loss, _group_ids_by_word(suffix, len(word_ids))
                    continue
                position -= 1
                node = self._last_nodes[word_ids[position]]
            edges = slice(self._edge_bounds[node], self._edge_bounds[node + 1])
            incoming = (
                column[edges].tolist()
                for column in (self._losses, self._starts, self._ids)
            )
            for edge_loss, start, piece in zip(*incoming):
                heapq.heappush(
                    queue,
                    (
                        loss + edge_loss,
                        next(tiebreaker),
                        position,
                        start,
                        (position, piece, suffix),
                    ),
                )

    def _best_path_nodes(self, best_edges: np.ndarray) -> np.ndarray:
        on_path = np.zeros(len(best_edges), bool)
        nodes = self._last_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[best_edges[nodes]]
            nodes = nodes[nodes > 0]
        return np.flatnonzero(on_path)


def _compute_forward_scores(
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    depths: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Compute each node's Viterbi score, vectorised over edges that end at the same offset within their words."""
    forward = np.full(n_nodes, -np.inf)
    forward[0] = 0
    by_depth = np.argsort(depths, kind="stable")
    starts, ends, scores, depths = (
        column.take(by_depth) for column in (starts, ends, scores, depths)
    )
    for lo, hi in pairwise(run_bounds(depths).tolist()):
        np.maximum.at(forward, ends[lo:hi], forward.take(starts[lo:hi]) + scores[lo:hi])
    return forward


def _group_ids_by_word(path: tuple | None, n_words: int) -> list[list[int]]:
    ids = [[] for _ in range(n_words)]
    while path:
        position, piece, path = path
        ids[position].append(piece)
    return ids
