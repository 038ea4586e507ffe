"""Jobs that apply, compare and explain the saved models on the stored profile table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.cluster import get_output_dir, repartition_for_parallelism
from spendprint.columns import CARD
from spendprint.learning import explanation, inspection
from spendprint.learning.early_stopping import auc_by_round, stopping_trace
from spendprint.learning.scoring import score_cards
from spendprint.learning.trees import TreeModel
from spendprint.operators.quantiles import compute_quantile_cuts
from spendprint.sources import files
from spendprint.sources.models import import_catalog
from spendprint.sources.warehouse import Warehouse


def card_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored card with the current model, returning its margin, score and business-use flag."""
    warehouse = Warehouse(spark, data_dir)
    return score_cards(warehouse.profiles(), warehouse.models().current()[1])


def model_save_and_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model in the catalog as a separate artifact and return the reloaded nodes."""
    nodes = (
        Warehouse(spark, data_dir)
        .models()
        .export(output_dir or get_output_dir(spark, "models"))
    )
    return nodes.select("model_id", *nodes.drop("model_id", "gain", "features").columns)


def outside_model_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import externally trained models, save them as artifacts and apply them to the stored cards.

    Returns every node with the number of cards that reach it and their mean score under the full model.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = output_dir or get_output_dir(spark, "imported-models")
    catalog = import_catalog(
        warehouse.table("outside_models"), warehouse.table("outside_trees")
    )
    node_stats = inspection.node_traffic(warehouse.profiles(), catalog.all())
    join_keys = ["model_id", "round_no", "node_id"]
    node_cols = [
        "feature",
        "threshold",
        "left_id",
        "right_id",
        "leaf_value",
        "cover",
        "base_margin",
    ]
    nodes_with_stats = catalog.export(output_path).join(node_stats, join_keys, "left")
    return nodes_with_stats.select(
        *join_keys, *node_cols, F.zeroifnull("cards").alias("cards"), "mean_score"
    )


def model_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the current model: its top ten features by split count and predictions for five sampled cards."""
    warehouse = Warehouse(spark, data_dir)
    catalog = warehouse.models()
    model_id, model = catalog.current()
    importance = inspection.split_counts(catalog.models, catalog.nodes()).where(
        F.col("model_id") == model_id
    )
    return inspection.spot_check(warehouse.profiles(), model, importance)


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split count and report their gain."""
    catalog = Warehouse(spark, data_dir).models()
    return inspection.split_counts(catalog.models, catalog.nodes())


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the same labelled cards, using the current model as the baseline."""
    warehouse = Warehouse(spark, data_dir)
    models = warehouse.models().all()
    return inspection.compare_models(
        warehouse.profiles(), models, incumbent=max(models)
    )


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's AUC on the stored cards per boosting round, until early stopping would trigger."""
    warehouse = Warehouse(spark, data_dir)
    return stopping_trace(
        auc_by_round(
            repartition_for_parallelism(warehouse.profiles(), CARD),
            warehouse.models().all(),
        )
    )


def card_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stored card's margin into exact feature attributions."""
    cards, model = _load_cards_and_current_model(spark, data_dir)
    return explanation.attributions(cards, model, [CARD]).withColumn(
        "expected_margin", F.lit(model.expected_margin)
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean attribution magnitude across all cards, with the direction of effect per class."""
    return explanation.influence_ranking(
        explanation.attributions(*_load_cards_and_current_model(spark, data_dir))
    )


def attribution_by_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise attributions for all cards by feature and value decile, and write the result."""
    cards, model = _load_cards_and_current_model(spark, data_dir)
    attributions = explanation.attributions(cards, model, kept=[])
    deciles = compute_quantile_cuts(
        Warehouse(spark, data_dir).profiles(), model.features, 10
    )
    path = files.join(output_dir or get_output_dir(spark, "attributions"), "by_value")
    return files.overwrite_table(
        explanation.attribution_spread(attributions, deciles), path
    )


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current model's pairwise feature interactions, which per-feature attributions do not show."""
    return explanation.interaction_summary(
        *_load_cards_and_current_model(spark, data_dir)
    )


def flagged_card_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reasons for each consumer card flagged for business use."""
    return explanation.reasons_for_flags(
        *_load_cards_and_current_model(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the current model's AUC when one feature at a time is permuted across cards."""
    warehouse = Warehouse(spark, data_dir)
    return inspection.auc_loss_when_shuffled(
        warehouse.profiles(), warehouse.models().current()[1]
    )


def feature_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence curves: the current model's mean margin as each feature varies."""
    return inspection.response_curves(*_load_cards_and_current_model(spark, data_dir))


def _load_cards_and_current_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeModel]:
    warehouse = Warehouse(spark, data_dir)
    return (
        repartition_for_parallelism(warehouse.profiles(), CARD),
        warehouse.models().current()[1],
    )
