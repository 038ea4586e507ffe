"""Probability calibration by isotonic regression, without sorting a whole run in a single task.

The pool adjacent violators algorithm (PAVA) can merge in any order, so each slice of a run's distinct
scores is pooled independently and only the resulting pools are merged in a second pass. Positive rates
strictly increase across pools, which keeps their number small: about the cube root of the entry count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.cluster import materialise, ship_package
from spendprint.columns import CARD, TARGET
from spendprint.functions.arithmetic import binary_search_floor
from spendprint.functions.scores import is_probability
from spendprint.operators.joins import skew_aware_join
from spendprint.operators.metrics import count_by_score
from spendprint.operators.ordering import SLICE, assign_slices
from spendprint.operators.score_runs import RUN, get_labelled_entries

_POOL_COLUMNS = ("low", "high", "positives", "entries")


def calibrate_scores(score_log: DataFrame) -> DataFrame:
    """Return distinct entries with a valid score, adding a ``corrected_score`` calibrated on their run's labels.

    The calibration curve is interpolated between labelled scores and constant outside their range.
    ``corrected_score`` is null for runs with no labels.
    """
    ship_package(score_log.sparkSession)
    score_counts = assign_slices(
        count_by_score(get_labelled_entries(score_log), [RUN]), [RUN], ["score"]
    ).selectExpr(
        SLICE,
        RUN,
        "score AS low",
        "score AS high",
        "positives",
        "positives + negatives AS entries",
    )
    pools = score_counts.groupBy(SLICE, RUN).applyInArrow(
        _pool_adjacent_violators,
        f"{RUN} bigint, low double, high double, positives bigint, entries bigint",
    )
    curves = pools.groupBy(RUN).applyInArrow(
        _build_calibration_curve,
        f"{RUN} bigint, knots array<double>, levels array<double>",
    )

    score = F.col("score")
    knots = F.col("knots")
    levels = F.col("levels")
    entries = (
        score_log.where(is_probability(score))
        .select("entry_id", RUN, CARD, TARGET, "score")
        .distinct()
    )
    joined = skew_aware_join(entries, materialise(curves), [RUN]).withColumn(
        "at", binary_search_floor(knots, score)
    )
    left = F.col("at")
    right = F.least(F.col("at") + 1, F.array_size(knots) - 1)
    fraction = F.greatest(
        F.try_divide(score - knots[left], knots[right] - knots[left]), F.lit(0.0)
    )
    calibrated_score = F.least(
        levels[left] + fraction * (levels[right] - levels[left]), levels[right]
    )
    return joined.select(*entries.columns, calibrated_score.alias("corrected_score"))


def _pool_adjacent_violators(intervals: pa.Table) -> pa.Table:
    pools = []
    for low, high, positives, entries in zip(
        *intervals.sort_by("low").select(_POOL_COLUMNS).to_pydict().values()
    ):
        while pools and pools[-1][2] * entries >= positives * pools[-1][3]:
            low, _, previous_positives, previous_entries = pools.pop()
            positives = positives + previous_positives
            entries = entries + previous_entries
        pools.append((low, high, positives, entries))
    return pa.table(
        {
            RUN: pa.repeat(intervals[RUN][0], len(pools)),
            **dict(zip(_POOL_COLUMNS, zip(*pools))),
        }
    )


def _build_calibration_curve(intervals: pa.Table) -> pa.Table:
    lows, highs, positives, entries = (
        column.to_numpy()
        for column in _pool_adjacent_violators(intervals).select(_POOL_COLUMNS).columns
    )
    knots = np.column_stack([lows, highs]).ravel()
    levels = np.repeat(positives / entries, 2)
    return pa.table({RUN: intervals[RUN][:1], "knots": [knots], "levels": [levels]})
