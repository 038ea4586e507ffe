"""Column expressions for classifier outputs. Margins are log-odds and scores are probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.functions.payments import is_business

# Avoids division by zero in the F-score when precision and recall are both 0.
F_SCORE_EPSILON = 1e-10


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def is_probability(score: Column) -> Column:
    """Check whether ``score`` is in [0, 1]. Return false for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def log_loss(margin: Column) -> Column:
    """Compute the per-row log loss in a numerically stable form that stays finite for extreme margins."""
    wrong_class_margin = F.when(is_business(), -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def f_score(precision: Column, recall: Column) -> Column:
    """Compute the F1 score, the harmonic mean of precision and recall."""
    return 2 * precision * recall / (precision + recall + F_SCORE_EPSILON)


def format_percentage(score: Column) -> Column:
    """Format a score as a percentage string, such as ``16.45%``."""
    return F.concat(F.format_number(score * 100, 2), F.lit("%"))


def confusion_counts(prediction: Column) -> list[Column]:
    """Return confusion matrix aggregates for a boolean ``prediction``, with business as the positive class."""
    return [
        F.count_if(prediction & is_business()).alias("true_positives"),
        F.count_if(prediction & ~is_business()).alias("false_positives"),
        F.count_if(~prediction & is_business()).alias("false_negatives"),
        F.count_if(~prediction & ~is_business()).alias("true_negatives"),
    ]
