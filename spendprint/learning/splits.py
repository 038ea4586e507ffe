"""Reduce step of a training pass: find each node's best split from a model's merged histograms."""

from collections.abc import Mapping

import numpy as np

from spendprint.learning.histograms import GRADIENT, HESSIAN, ROWS, Probe
from spendprint.learning.trees import LEAF
from spendprint.settings import BoostingSettings

# Gains below MIN_GAIN are rounding noise. Gains within the relative GAIN_TOLERANCE are treated as ties.
MIN_GAIN = 1e-12
GAIN_TOLERANCE = 1e-9

# Layout of a node's split statistics: total sums, left-child sums, best split. ``FEATURE`` is ``LEAF`` if there is no gain.
WHOLE = slice(0, 3)
LEFT = slice(3, 6)
FEATURE = 6
CUT = 7
GAIN = 8

_MIN_HESSIAN = 1e-9


def leaf_value(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Compute the leaf value from ``sums``: the L1/L2-regularised Newton step scaled by the learning rate."""
    neg_gradient, hessian = _regularise_sums(sums, settings)
    return settings.learning_rate * neg_gradient / hessian


def compute_node_splits(
    probe: Probe, probed_histograms: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return split statistics with axes (statistic, probed node, the node followed by its sibling if any).

    ``probed_histograms`` holds the histograms of all nodes probed so far in this tree. Sibling histograms
    are derived by subtraction from the parent's histogram.
    """
    histograms = dict(probed_histograms)
    sibling_groups = {0: [0]}
    for parent, children in enumerate(zip(probe.tree.left, probe.tree.right)):
        for node, sibling in (children, children[::-1]):
            if node in probed_histograms:
                histograms[sibling], sibling_groups[node] = histograms[
                    parent
                ] - probed_histograms[node], [node, sibling]
    split_stats = [
        [_find_best_split(histograms[member], probe) for member in sibling_groups[node]]
        for node in probe.nodes
    ]
    return np.moveaxis(split_stats, -1, 0)


def _find_best_split(histograms: np.ndarray, probe: Probe) -> list[float]:
    """Find a node's highest-gain split, breaking ties by feature order and then by the lowest bin."""
    left_sums = histograms.cumsum(axis=-1)
    gains = _split_gain(left_sums, left_sums[..., -1:], probe.settings)
    best_gain = gains.max()
    feature_idx, bin_idx = divmod(
        int(np.argmax(gains >= best_gain * (1 - GAIN_TOLERANCE))), gains.shape[1]
    )
    feature = probe.features[feature_idx] if best_gain > MIN_GAIN else LEAF
    return [
        *left_sums[:, feature_idx, -1],
        *left_sums[:, feature_idx, bin_idx],
        feature,
        bin_idx,
        gains[feature_idx, bin_idx],
    ]


def _structure_score(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    neg_gradient, hessian = _regularise_sums(sums, settings)
    return neg_gradient * neg_gradient / hessian


def _regularise_sums(
    sums: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    neg_gradient = (
        np.minimum(np.maximum(sums[GRADIENT], -settings.l1), settings.l1)
        - sums[GRADIENT]
    )
    return neg_gradient, np.maximum(sums[HESSIAN] + settings.l2, _MIN_HESSIAN)


def _split_gain(
    left: np.ndarray, parent: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    right = parent - left
    meets_min_rows = np.minimum(left[ROWS], right[ROWS]) >= settings.min_leaf_rows
    return (
        _structure_score(left, settings)
        + _structure_score(right, settings)
        - _structure_score(parent, settings)
    ) * meets_min_rows
