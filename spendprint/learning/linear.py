"""L2-regularised logistic regression on standardised features, used as a baseline for the tree models.

With this few features, Newton's method converges to machine precision in under ten passes.
MLlib's L-BFGS needs several times as many and is a few digits less precise.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import ship_package
from spendprint.columns import CARD, TARGET
from spendprint.functions.scores import margin_to_probability
from spendprint.learning.boosting import require_both_classes
from spendprint.learning.scoring import BATCH_ROWS, select_inputs
from spendprint.operators.batches import extract_numeric_columns, rebatch_into_tables
from spendprint.operators.scaling import standardise_features

_MAX_ITERATIONS = 100
# Convergence is quadratic, so the remaining error is roughly the square of this step size.
_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-12


def compute_logistic_scores(
    cards: DataFrame, features: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression and return each card's ``score``.

    The objective is the mean log loss plus ``l2_penalty`` times the sum of squared weights. The
    intercept is not regularised.
    """
    require_both_classes(cards)
    scaled_df = standardise_features(
        select_inputs(cards, features, [CARD, TARGET]), features
    )
    intercept, *weights = _fit_weights(
        scaled_df.drop(CARD), features, l2_penalty
    ).tolist()
    margin = sum(
        (weight * F.col(name) for name, weight in zip(features, weights)),
        F.lit(intercept),
    )
    return scaled_df.select(CARD, TARGET, margin_to_probability(margin).alias("score"))


def _fit_weights(
    cards: DataFrame, features: Sequence[str], l2_penalty: float
) -> np.ndarray:
    ridge = np.array([0.0] + [2 * l2_penalty] * len(features))
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            cards, features, candidate_weights
        )
        loss += ridge @ candidate_weights**2 / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = candidate_weights, loss
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise RuntimeError(
        f"The logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    cards: DataFrame, features: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian at ``weights``, where ``weights[0]`` is the intercept."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_into_tables(batches, BATCH_ROWS):
            labels, *columns = extract_numeric_columns(table, [TARGET, *features])
            design_matrix = np.array([np.ones(len(table)), *columns])
            margins = weights @ design_matrix
            scores = np.exp(-np.logaddexp(0, -margins))
            loss = (np.logaddexp(0, margins) - labels * margins).sum()
            hessian = design_matrix * (scores * (1 - scores)) @ design_matrix.T
            sums = np.concatenate(
                [[len(table), loss], design_matrix @ (scores - labels), hessian.ravel()]
            )
            yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    ship_package(cards.sparkSession)
    sums = (
        cards.mapInArrow(compute_partial_sums, "position bigint, value double")
        .groupBy("position")
        .sum("value")
    )
    row_count, *totals = (value for _, value in sorted(sums.collect()))
    (loss,), gradient, hessian = np.split(
        np.array(totals) / row_count, [1, 1 + len(weights)]
    )
    return loss, gradient, hessian.reshape(len(weights), -1)
