"""Brute-force, single-machine reference implementations used as test oracles."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from tests import samples


def sigmoid(logits):
    return 1 / (1 + np.exp(-np.asarray(logits)))


def auc(targets, scores) -> float:
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    positives = scores[targets == 1, None]
    negatives = scores[targets == 0]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def best_single_feature_auc(cards: pd.DataFrame, features: Sequence[str]) -> float:
    return max(abs(auc(cards.target, cards[name]) - 0.5) + 0.5 for name in features)


def f1(targets, scores, threshold: float) -> float:
    targets = np.asarray(targets)
    predictions = np.asarray(scores) >= threshold
    true_positives = int(targets[predictions].sum())
    precision = true_positives / predictions.sum()
    recall = true_positives / targets.sum()
    return 2 * precision * recall / (precision + recall + 1e-10)


def best_threshold(targets, scores) -> float:
    return max(np.unique(scores), key=lambda threshold: f1(targets, scores, threshold))


def regularised_leaf_score_and_value(
    targets, logits, l1: float = 10, l2: float = 10
) -> tuple[float, float]:
    """Return the regularised score of a leaf holding these samples, and its value before shrinkage."""
    scores = sigmoid(logits)
    gradient = (scores - targets).sum()
    hessian = (scores * (1 - scores)).sum()
    thresholded_gradient = math.copysign(max(abs(gradient) - l1, 0), gradient)
    return thresholded_gradient**2 / (hessian + l2), -thresholded_gradient / (
        hessian + l2
    )


def quantile_cuts(values, num_bins: int) -> list[float]:
    sorted_values = sorted(map(float, values))
    return [
        sorted_values[-(-k * len(sorted_values) // num_bins) - 1]
        for k in range(1, num_bins)
    ]


def load_current_model(data_dir: str) -> tuple[pd.Series, list[Sequence[dict]]]:
    """Return the catalog row and trees of the latest model."""
    metadata = samples.read(data_dir, "saved_models").sort_values("model_id").iloc[-1]
    trees = samples.read(data_dir, "model_trees").sort_values("round_no")
    return metadata, list(trees[trees.model_id == metadata.model_id].nodes)


def expected_output(
    nodes: Sequence[dict], known_features: Mapping[str, float], node_id: int = 0
) -> float:
    """Return a tree's expected output given ``known_features``, weighting the branches of other splits by cover."""
    node = nodes[int(node_id)]
    if node["feature"] is None:
        return node["leaf_value"]
    if node["feature"] in known_features:
        child_key = (
            "left_id"
            if known_features[node["feature"]] <= node["threshold"]
            else "right_id"
        )
        return expected_output(nodes, known_features, node[child_key])
    return sum(
        expected_output(nodes, known_features, node[child_key])
        * nodes[int(node[child_key])]["cover"]
        / node["cover"]
        for child_key in ("left_id", "right_id")
    )


def margins(metadata: pd.Series, trees: Sequence, cards: pd.DataFrame) -> np.ndarray:
    rows = cards[list(metadata.features)].to_dict("records")
    return metadata.base_margin + np.array(
        [sum(expected_output(nodes, row) for nodes in trees) for row in rows]
    )


def shapley_values(trees: Sequence, card: Mapping[str, float]) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of the card's features."""
    coalition_values = {
        frozenset(subset): sum(
            expected_output(nodes, {name: card[name] for name in subset})
            for nodes in trees
        )
        for size in range(len(card) + 1)
        for subset in combinations(card, size)
    }
    return {
        name: sum(
            (coalition_values[subset | {name}] - coalition_values[subset])
            / (len(card) * math.comb(len(card) - 1, len(subset)))
            for subset in coalition_values
            if name not in subset
        )
        for name in card
    }


def shapley_interaction(
    trees: Sequence, card: Mapping[str, float], pair: tuple[str, str]
) -> float:
    """Compute a feature pair's SHAP interaction value (half its joint effect) over all subsets of other features."""

    def coalition_value(*features: str) -> float:
        return sum(
            expected_output(nodes, {name: card[name] for name in features})
            for nodes in trees
        )

    other_features = [name for name in card if name not in pair]
    return sum(
        (
            coalition_value(*subset, *pair)
            - coalition_value(*subset, pair[0])
            - coalition_value(*subset, pair[1])
            + coalition_value(*subset)
        )
        / (2 * (len(other_features) + 1) * math.comb(len(other_features), size))
        for size in range(len(other_features) + 1)
        for subset in combinations(other_features, size)
    )


def card_masks_by_node(
    nodes: Sequence[dict], cards: pd.DataFrame
) -> dict[int, np.ndarray]:
    """Map each node ID to a boolean mask of the cards that reach the node."""
    masks, stack = {0: np.ones(len(cards), bool)}, [0]
    while stack:
        node_id = stack.pop()
        node = nodes[node_id]
        if node["feature"] is not None:
            goes_left = cards[node["feature"]].to_numpy() <= node["threshold"]
            left = int(node["left_id"])
            right = int(node["right_id"])
            masks[left], masks[right] = (
                masks[node_id] & goes_left,
                masks[node_id] & ~goes_left,
            )
            stack += [left, right]
    return masks
