"""Feature scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardise_features(cards: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert features to z-scores using the sample standard deviation. Constant features and nulls become 0."""
    stats = cards.selectExpr(
        *(f"struct(avg({name}), stddev_samp({name}))" for name in features)
    ).first()
    return cards.withColumns(
        {
            name: F.zeroifnull((F.col(name) - mean) / stddev) if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )
