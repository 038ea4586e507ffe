"""MLlib gradient-boosted trees trained on the same inputs, used as a baseline for the regularised trees."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.cluster import make_unique_path, get_shared_dir
from spendprint.columns import CARD, TARGET
from spendprint.learning.boosting import require_both_classes
from spendprint.learning.scoring import select_inputs
from spendprint.learning.trees import TreeModel
from spendprint.settings import BinningSettings, BoostingSettings
from spendprint.sources import files
from spendprint.sources.models import model_from_nodes


def with_feature_vector(cards: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the card number, target and assembled ``features`` vector column for MLlib estimators."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(select_inputs(cards, features, [CARD, TARGET])).select(
        CARD, TARGET, "features"
    )


def build_mllib_classifier(
    settings: BoostingSettings, binning: BinningSettings = BinningSettings()
) -> GBTClassifier:
    """Build a ``GBTClassifier`` from ``settings``. MLlib does not support the L1/L2 penalties or ``max_leaves``."""
    return GBTClassifier(
        labelCol=TARGET,
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxBins=binning.max_bins,
        seed=settings.seed,
    )


def fit_mllib_trees(
    cards: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> TreeModel:
    """Fit an MLlib GBT classifier and convert it to a ``TreeModel`` that can be saved, scored and explained."""
    require_both_classes(cards)
    # MLlib only truncates the lineage of its intermediate predictions if a checkpoint directory is set.
    get_shared_dir(cards.sparkSession)
    gbt_model = build_mllib_classifier(settings).fit(
        with_feature_vector(cards, features)
    )
    return from_mllib(cards.sparkSession, gbt_model, features)


def from_mllib(
    spark: SparkSession, gbt_model: GBTClassificationModel, features: Sequence[str]
) -> TreeModel:
    """Convert a fitted MLlib model to a ``TreeModel`` by saving it and reading back its node table."""
    model_dir = make_unique_path(spark, "mllib-trees")
    gbt_model.save(model_dir)
    is_split = F.col("leftChild") >= 0
    # MLlib's raw prediction is half the log-odds.
    leaf_value = 2 * F.lit(gbt_model.treeWeights)[F.col("treeID")] * F.col("prediction")
    nodes_df = (
        spark.read.parquet(files.join(model_dir, "data"))
        .select("treeID", "nodeData.*")
        .select(
            (F.col("treeID") + 1).alias("round_no"),
            F.col("id").alias("node_id"),
            F.get(F.lit(list(features)), F.col("split.featureIndex")).alias("feature"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.when(is_split, F.col("leftChild")).alias("left_id"),
            F.when(is_split, F.col("rightChild")).alias("right_id"),
            F.when(~is_split, leaf_value).alias("leaf_value"),
            F.col("rawCount").alias("cover"),
            F.when(is_split, F.col("gain") * F.col("rawCount")).alias("gain"),
        )
    )
    return model_from_nodes(nodes_df, features, base_margin=0.0)
