"""Gradient-boosted oblivious trees with logistic loss, trained on a bounded sample of candidates.

All nodes at a level share the same split, so evaluating a tree takes a few comparisons and one table lookup.
"""

from typing import NamedTuple

import numpy as np

_L2 = 1.0


class ObliviousTrees(NamedTuple):
    """A tree ensemble, stored as a split feature and threshold per tree level and log-odds per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        bit_weights = 2 ** np.arange(self.cuts.shape[1])[::-1]
        return sum(
            leaves[(rows[:, features] > cuts) @ bit_weights]
            for features, cuts, leaves in zip(*self)
        )


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, rounds: int, depth: int, learning_rate: float
) -> ObliviousTrees:
    """Fit trees by Newton boosting with exhaustive split search. Features must be small non-negative integers."""
    columns = np.ascontiguousarray(rows.T, dtype=np.intp)
    margins = np.zeros(len(rows))
    trees = []
    for _ in range(rounds):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        leaf, splits = np.zeros(len(rows), np.intp), []
        for level in range(depth):
            gains = [
                _score_cuts(column, leaf, 2**level, derivatives) for column in columns
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            threshold = int(gains[feature].argmax())
            splits.append((feature, threshold))
            leaf = 2 * leaf + (columns[feature] > threshold)
        neg_grad, hessian = (
            np.bincount(leaf, derivative, 2**depth) for derivative in derivatives
        )
        leaf_values = learning_rate * neg_grad / (hessian + _L2)
        margins += leaf_values[leaf]
        trees.append((*zip(*splits), leaf_values))
    return ObliviousTrees(*map(np.array, zip(*trees)))


def _score_cuts(
    column: np.ndarray,
    leaf: np.ndarray,
    n_leaves: int,
    derivatives: tuple[np.ndarray, ...],
) -> np.ndarray:
    n_bins = column.max() + 1
    bin_ids = leaf * n_bins + column
    histograms = np.array(
        [
            np.bincount(bin_ids, derivative, n_leaves * n_bins)
            for derivative in derivatives
        ]
    )
    left = histograms.reshape(2, n_leaves, n_bins).cumsum(axis=2)
    return sum(
        neg_grad**2 / (hessian + _L2)
        for neg_grad, hessian in (left, left[..., -1:] - left)
    ).sum(axis=0)
