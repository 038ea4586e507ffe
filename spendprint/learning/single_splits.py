"""Exact search for each feature's best root split, using all distinct values instead of bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.columns import TARGET
from spendprint.learning.splits import MIN_GAIN
from spendprint.operators.grids import build_grid
from spendprint.operators.metrics import CLASS_COUNTS, count_by_score
from spendprint.operators.ordering import with_running_totals
from spendprint.operators.quantiles import unpivot_features
from spendprint.settings import BoostingSettings


def find_best_splits(
    cards: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return each feature's highest-gain threshold in the first boosting round, with the leaf sizes and values.

    Ties are broken by the lowest threshold. Features with no positive-gain split get nulls.
    """
    counts_df = count_by_score(
        unpivot_features(cards, features, [TARGET]), ["feature"], "value"
    )
    cumulative_df = with_running_totals(
        counts_df, ["feature"], [F.asc_nulls_last("score")], CLASS_COUNTS
    )

    # Before the first round, every card's score is the prior, i.e. the positive rate.
    candidates_df = cumulative_df.selectExpr(
        "feature",
        "score AS threshold",
        "positives_total + negatives_total AS whole_cards",
        "positives_total AS whole_positives",
        "positives_before + positives + negatives_before + negatives AS left_cards",
        "positives_before + positives AS left_positives",
        "whole_cards - left_cards AS right_cards",
        "whole_positives - left_positives AS right_positives",
        "whole_positives / whole_cards AS prior",
    )
    for side in ("whole", "left", "right"):
        residual = f"{side}_positives - {side}_cards * prior"
        candidates_df = candidates_df.selectExpr(
            "*",
            f"sign({residual}) * greatest(abs({residual}) - {settings.l1}D, 0) AS {side}_descent",
            f"try_divide({side}_descent, {side}_cards * prior * (1 - prior) + {settings.l2}D) AS {side}_step",
        )
    split = F.struct(
        "threshold",
        "gain",
        "left_cards",
        "right_cards",
        (settings.learning_rate * F.col("left_step")).alias("left_value"),
        (settings.learning_rate * F.col("right_step")).alias("right_value"),
    )
    best_splits_df = (
        candidates_df.where(
            F.least("left_cards", "right_cards") >= settings.min_leaf_rows
        )
        .withColumn(
            "gain",
            F.expr(
                "left_descent * left_step + right_descent * right_step - whole_descent * whole_step"
            ),
        )
        .groupBy("feature")
        .agg(F.max_by(split, F.struct("gain", -F.col("threshold"))).alias("best"))
        .where(F.col("best.gain") > MIN_GAIN)
    )
    all_features_df = build_grid(cards.sparkSession, feature=features)
    return all_features_df.join(best_splits_df, "feature", "left").select(
        "feature", "best.*"
    )
