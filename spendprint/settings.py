"""Immutable configuration for business rules and hyperparameters."""

from dataclasses import dataclass

from spendprint.columns import CARD, LEAKY_FEATURES, TARGET

MAX_TREE_DEPTH = 12


@dataclass(frozen=True)
class PaymentRules:
    """Rules that identify domestic, online, advertising and night payments. Strings are matched exactly."""

    home_country: str = "Kazakhstan"
    online_channel: str = "online"
    advertising_categories: tuple[str, ...] = ("7311",)
    night_ends_at_hour: int = 6


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a gradient-boosted tree classifier with logistic loss."""

    rounds: int = 500
    learning_rate: float = 0.03
    max_leaves: int = 31
    max_depth: int = 5
    l1: float = 10.0
    l2: float = 10.0
    feature_fraction: float = 0.8
    min_leaf_rows: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        checks = {
            "rounds must be at least 1": self.rounds >= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "max_leaves must be at least 2": self.max_leaves >= 2,
            f"max_depth must be from 1 to {MAX_TREE_DEPTH}": 1
            <= self.max_depth
            <= MAX_TREE_DEPTH,
            "l1 and l2 must not be negative": self.l1 >= 0 and self.l2 >= 0,
            "feature_fraction must be above 0 and at most 1": 0
            < self.feature_fraction
            <= 1,
            "min_leaf_rows must be at least 1": self.min_leaf_rows >= 1,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))


@dataclass(frozen=True)
class BinningSettings:
    """Quantile binning settings. The edges of each feature's ``max_bins`` bins are the candidate splits."""

    max_bins: int = 255

    def __post_init__(self) -> None:
        if self.max_bins < 2:
            raise ValueError("max_bins must be at least 2")


@dataclass(frozen=True)
class TrainingSettings:
    """Cross-validation settings and the features to exclude from training.

    ``label`` is the column to predict. Rows with the same value in the ``group`` column go to the same fold.
    """

    boosting: BoostingSettings = BoostingSettings()
    binning: BinningSettings = BinningSettings()
    folds: int = 5
    patience: int = 50
    excluded: tuple[str, ...] = LEAKY_FEATURES
    label: str = TARGET
    group: str = CARD

    def __post_init__(self) -> None:
        if self.folds < 2 or self.patience < 1:
            raise ValueError("folds must be at least 2, and patience at least 1")
