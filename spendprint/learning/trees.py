"""Gradient-boosted tree model representation: a base margin and a list of decision trees.

Model size depends on the hyperparameters rather than the data, so a model can be sent to every task.
Within a task, ``columns`` holds a batch of cards as one array per feature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np

from spendprint.columns import FOLD

LEAF = -1

Columns = Sequence[np.ndarray]
ByFeature = dict[int, np.ndarray]


def _branchless_where(
    goes_left: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Branchless equivalent of ``np.where``, which is many times slower on an unpredictable condition."""
    return right ^ goes_left.view(np.uint8) * (left ^ right)


@dataclass
class Tree:
    """A decision tree stored as parallel lists, root first. A row goes left when its value <= threshold.

    ``feature`` is an index into the model's feature list, or ``LEAF``. A leaf's ``value`` is in
    log-odds, with shrinkage already applied. ``cover`` counts the training cards that reached the node.
    """

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    @classmethod
    def single_leaf(cls, cover: int = 0) -> "Tree":
        """Create a tree with no splits and an output of zero."""
        tree = cls()
        tree._add_leaf(cover)
        return tree

    def __len__(self) -> int:
        return len(self.feature)

    def split(
        self, node: int, feature: int, threshold: float, gain: float = 0.0
    ) -> tuple[int, int]:
        """Split a leaf and return the indices of its two new children."""
        self.feature[node], self.threshold[node] = feature, threshold
        self.value[node], self.gain[node] = 0.0, gain
        self.left[node], self.right[node] = self._add_leaf(), self._add_leaf()
        return self.left[node], self.right[node]

    def paths(self) -> Iterator[list[int]]:
        """Yield the path from the root to each node, in pre-order."""
        stack = [[0]]
        while stack:
            path = stack.pop()
            yield path
            if self.feature[path[-1]] != LEAF:
                stack += [[*path, self.right[path[-1]]], [*path, self.left[path[-1]]]]

    def depth(self) -> int:
        """Return the number of splits on the longest path."""
        return max(map(len, self.paths())) - 1

    def totals(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum ``leaf_values`` over each node's subtree. The input has one entry per node, 0 for internal nodes."""
        totals = np.zeros_like(leaf_values)
        for path in self.paths():
            totals[path] += leaf_values[path[-1]]
        return totals

    def leaf_reached(self, columns: Columns) -> np.ndarray:
        """Return the leaf index for each row."""
        return self._leaf_below(np.min_scalar_type(len(self)).type, 0, columns)

    def leaves_reached(
        self, columns: Columns, substitutes: ByFeature
    ) -> tuple[np.ndarray, ByFeature]:
        """Return the baseline leaf indices, and the leaf indices with one feature substituted at a time.

        Features that the tree does not split on are omitted from the second result.
        """
        index_type = np.min_scalar_type(len(self)).type

        def traverse(node: int) -> tuple[np.ndarray, ByFeature]:
            feature = self.feature[node]
            threshold = self.threshold[node]
            if feature == LEAF:
                return index_type(node), {}
            (left, left_by_feature), (right, right_by_feature) = traverse(
                self.left[node]
            ), traverse(self.right[node])
            goes_left = columns[feature] <= threshold
            leaves_by_feature = {}
            for substituted, values in substitutes.items():
                if (
                    substituted == feature
                    or substituted in left_by_feature
                    or substituted in right_by_feature
                ):
                    left_mask = (
                        values <= threshold if substituted == feature else goes_left
                    )
                    leaves_by_feature[substituted] = _branchless_where(
                        left_mask,
                        left_by_feature.get(substituted, left),
                        right_by_feature.get(substituted, right),
                    )
            return _branchless_where(goes_left, left, right), leaves_by_feature

        return traverse(0)

    def output(self, columns: Columns) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        return np.take(self.value, self.leaf_reached(columns), mode="clip")

    def _leaf_below(self, index_type: type, node: int, columns: Columns) -> np.ndarray:
        if self.feature[node] == LEAF:
            return index_type(node)
        left = self._leaf_below(index_type, self.left[node], columns)
        right = self._leaf_below(index_type, self.right[node], columns)
        return _branchless_where(
            columns[self.feature[node]] <= self.threshold[node], left, right
        )

    def _add_leaf(self, cover: int = 0) -> int:
        self.feature.append(LEAF)
        self.threshold.append(0.0)
        self.left.append(LEAF)
        self.right.append(LEAF)
        self.value.append(0.0)
        self.cover.append(cover)
        self.gain.append(0.0)
        return len(self) - 1


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree classifier. A score at or above ``decision_threshold`` means business use."""

    features: tuple[str, ...]
    base_margin: float
    trees: tuple[Tree, ...]
    decision_threshold: float = 0.5

    @property
    def expected_margin(self) -> float:
        """The mean margin of the training cards."""
        return self.base_margin + sum(
            float(np.dot(tree.value, tree.cover)) / tree.cover[0] for tree in self.trees
        )

    def first_rounds(self, num_rounds: int) -> "TreeModel":
        """Return the model truncated to its first ``num_rounds`` trees."""
        return replace(self, trees=self.trees[:num_rounds])

    def margins(self, columns: Columns) -> np.ndarray:
        """Return each row's log-odds of business use."""
        margins = self._starting_margins(columns)
        for tree in self.trees:
            margins += tree.output(columns)
        return margins

    def margins_by_round(self, columns: Columns) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each boosting round."""
        margins = self._starting_margins(columns)
        for tree in self.trees:
            margins = margins + tree.output(columns)
            yield margins

    def margins_with_substitutes(
        self, columns: Columns, substitutes: ByFeature
    ) -> ByFeature:
        """Compute margins with one feature substituted at a time, holding the others fixed.

        Each feature's substitute values and resulting margins have one row per variant.
        """
        base_margins = self._starting_margins(columns)
        margins = {
            feature: np.tile(base_margins, (len(values), 1))
            for feature, values in substitutes.items()
        }
        for tree in self.trees:
            baseline_leaves, leaves_by_feature = tree.leaves_reached(
                columns, substitutes
            )
            for feature, feature_margins in margins.items():
                feature_margins += np.take(
                    tree.value, leaves_by_feature.get(feature, baseline_leaves)
                )
        return margins

    def _starting_margins(self, columns: Columns) -> np.ndarray:
        return np.full(len(columns[0]), self.base_margin, float)


@dataclass(frozen=True)
class OutOfFoldModel:
    """One model per held-out fold. Each card is scored by the model trained without its fold."""

    models: tuple[TreeModel, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """The input columns required for scoring."""
        return (*self.models[0].features, FOLD)

    def margins(self, columns: Columns) -> np.ndarray:
        """Return each row's out-of-fold log-odds."""
        *feature_columns, folds = columns
        margins = np.full(len(folds), np.nan)
        for fold, model in enumerate(self.models):
            row_indices = np.flatnonzero(folds == fold)
            margins[row_indices] = model.margins(
                [column[row_indices] for column in feature_columns]
            )
        return margins
