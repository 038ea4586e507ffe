"""Gradient-boosted tree training. Models trained on the same dataset share passes over the data."""

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from spendprint.columns import BUSINESS, CARD, CONSUMER, TARGET, require_columns
from spendprint.errors import SingleClassError
from spendprint.learning.growth import TreeGrower
from spendprint.learning.histograms import ROWS
from spendprint.learning.splits import leaf_value
from spendprint.learning.training_rows import TrainingRows
from spendprint.learning.trees import LEAF, Tree, TreeModel
from spendprint.operators.quantiles import compute_distinct_cuts
from spendprint.settings import BinningSettings, BoostingSettings


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model: features, hyperparameters and an optional held-out ``fold``."""

    features: Sequence[str]
    settings: BoostingSettings = BoostingSettings()
    held_out_fold: int | None = None


def has_both_classes(cards: DataFrame) -> bool:
    """Check whether both business and consumer cards are present. Raise ``ValueError`` for any other target."""
    targets = {
        row[TARGET] for row in cards.select(TARGET).distinct().limit(3).collect()
    }
    if not targets <= {CONSUMER, BUSINESS}:
        raise ValueError(f"Every target must be {CONSUMER} or {BUSINESS}")
    return len(targets) == 2


def require_both_classes(
    cards: DataFrame, dataset_name: str = "The training cards"
) -> None:
    """Raise ``SingleClassError`` unless both business and consumer cards are present."""
    if not has_both_classes(cards):
        raise SingleClassError(
            f"{dataset_name} must include both classes, business and consumer"
        )


class Booster:
    """Trains several models concurrently and lets the caller inspect or stop each one during training.

    ``cuts`` maps each feature to its candidate split thresholds. Use this class as a context manager.
    """

    def __init__(
        self,
        cards: DataFrame,
        specs: Sequence[FitSpec],
        cuts: Mapping[str, Sequence[float]],
    ) -> None:
        self._spark = cards.sparkSession
        self._fits = list(specs)
        self._names = list(cuts)
        self._cuts = list(cuts.values())
        self._rows = TrainingRows(cards, cuts, [spec.held_out_fold for spec in specs])
        self._growers = [
            TreeGrower(list(map(self._names.index, spec.features)), spec.settings)
            for spec in specs
        ]

    def __enter__(self) -> "Booster":
        return self

    def __exit__(self, *_) -> None:
        self._rows.close()

    def grow(self, until_round: float | Sequence[float] = math.inf) -> None:
        """Add trees until every model finishes or reaches ``until_round``, a single limit or one per model."""
        round_limits = (
            until_round
            if isinstance(until_round, Sequence)
            else [until_round] * len(self._fits)
        )
        # Train model groups concurrently, so executors work on one group while splits are chosen for another.
        train_group = inheritable_thread_target(self._spark)(self._grow_team)
        with ThreadPoolExecutor(len(self._rows.teams)) as pool:
            try:
                for future in as_completed(
                    [
                        pool.submit(train_group, group, round_limits)
                        for group in self._rows.teams
                    ]
                ):
                    future.result()
            except BaseException:
                for grower in self._growers:
                    grower.stop()
                raise

    def stop(self, model_idx: int) -> None:
        """Stop training the model at this index."""
        self._growers[model_idx].stop()

    def is_finished(self, model_idx: int) -> bool:
        """Check whether the model at this index has finished training."""
        return self._growers[model_idx].finished

    def model(self, model_idx: int) -> TreeModel:
        """Return a snapshot of the model at this index. If no split had positive gain, it has one single-leaf tree."""
        features = tuple(self._fits[model_idx].features)

        def unbin_tree(tree: Tree) -> Tree:
            splits = list(zip(tree.feature, tree.threshold))
            return replace(
                tree,
                feature=[
                    LEAF if feature == LEAF else features.index(self._names[feature])
                    for feature, _ in splits
                ],
                threshold=[
                    0.0 if feature == LEAF else self._cuts[feature][bin_idx]
                    for feature, bin_idx in splits
                ],
            )

        trees = self._growers[model_idx].trees or [
            Tree.single_leaf(cover=self._rows.sizes[model_idx])
        ]
        return TreeModel(
            features, self._rows.base_margins[model_idx], tuple(map(unbin_tree, trees))
        )

    def _grow_team(self, group: Sequence[int], round_limits: Sequence[float]) -> None:
        def needs_tree(idx: int) -> bool:
            return (
                not self.is_finished(idx)
                and len(self._growers[idx].trees) < round_limits[idx]
            )

        # Finish all in-progress trees first, so the models in a group start the next round together.
        while active := [
            idx for idx in group if self._growers[idx].is_below_root
        ] or list(filter(needs_tree, group)):
            for idx, splits in self._rows.measure(
                {idx: self._growers[idx].probe() for idx in active}
            ).items():
                tree = self._growers[idx].advance(splits)
                if tree is not None:
                    self._rows.add_tree(idx, tree)


def fit_models(
    cards: DataFrame,
    specs: Sequence[FitSpec],
    binning: BinningSettings = BinningSettings(),
) -> list[TreeModel]:
    """Train one model per spec. ``cards`` is scanned several times, so it should be stored or materialised."""
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    require_columns(cards, [CARD, TARGET, *features], "The profile table")
    require_both_classes(cards)
    cuts = compute_distinct_cuts(cards, features, binning.max_bins)
    with Booster(cards, specs, cuts) as booster:
        booster.grow()
        return [booster.model(model_idx) for model_idx in range(len(specs))]


def fit_model(
    cards: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
    binning: BinningSettings = BinningSettings(),
) -> TreeModel:
    """Train a single classifier on all rows of ``cards``."""
    return fit_models(cards, [FitSpec(features, settings)], binning)[0]


def refit_leaves(
    cards: DataFrame, model: TreeModel, settings: BoostingSettings = BoostingSettings()
) -> TreeModel:
    """Refit a model's leaf values on new data, one tree at a time, keeping the existing splits.

    The base margin and node covers are recomputed from ``cards``. Leaves with no rows get a value of 0.
    """
    require_columns(cards, [CARD, TARGET, *model.features], "The profile table")
    require_both_classes(cards)
    splits = sorted(
        {split for tree in model.trees for split in zip(tree.feature, tree.threshold)}
    )
    cuts = {name: [] for name in model.features}
    bin_by_split = {}
    for feature, threshold in splits:
        if feature != LEAF:
            feature_cuts = cuts[model.features[feature]]
            bin_by_split[feature, threshold] = len(feature_cuts)
            feature_cuts.append(threshold)

    trees = []
    with TrainingRows(cards, cuts) as training_rows:
        for tree in model.trees:
            binned_tree = replace(
                tree,
                threshold=[
                    bin_by_split.get(split, 0)
                    for split in zip(tree.feature, tree.threshold)
                ],
            )
            sums = training_rows.leaf_sums(0, binned_tree)
            leaf_values = leaf_value(sums, settings).tolist()
            training_rows.add_tree(0, replace(binned_tree, value=leaf_values))
            trees.append(
                replace(
                    tree,
                    value=leaf_values,
                    cover=tree.totals(sums[ROWS].astype(int)).tolist(),
                )
            )
        return replace(
            model, base_margin=training_rows.base_margins[0], trees=tuple(trees)
        )
