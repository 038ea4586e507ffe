import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from spendprint.columns import CARD
from spendprint.errors import MissingInputError, SchemaError
from spendprint.learning import mllib_trees
from spendprint.learning.boosting import fit_model
from spendprint.learning.estimator import BoostedTreesClassifier
from spendprint.learning.scoring import build_input_vectors, score_cards
from spendprint.plans import saved_models
from spendprint.settings import BoostingSettings
from spendprint.sources import models
from spendprint.sources.models import (
    ModelCatalog,
    artifact_path,
    load_model,
    read_node_tables,
    save_model,
)
from tests import brute_force, samples
from tests.comparison import assert_same_rows
from tests.samples import MODEL_INPUTS


def test_saved_model_round_trips_and_overwrites_existing_model(spark, odd, tmp_path):
    for model in odd.models().all().values():
        save_model(spark, model, tmp_path / "model")
        assert load_model(spark, tmp_path / "model") == model


def test_missing_model_raises(spark, odd, tmp_path):
    catalog = odd.models()
    for load in (
        lambda: load_model(spark, tmp_path / "absent"),
        lambda: load_model(spark, tmp_path),
        ModelCatalog(catalog.models.limit(0), catalog.trees).current,
        ModelCatalog(catalog.models, catalog.trees.limit(0)).current,
    ):
        with pytest.raises(MissingInputError):
            load()


def test_exported_models_round_trip_and_nodes_are_read_from_artifacts(
    spark, odd, tmp_path
):
    odd.models().export(tmp_path)
    nodes_df = saved_models.model_save_and_load(spark, odd.folder, tmp_path)
    assert nodes_df.count() == odd.models().nodes().count()
    assert {path.split("/")[-2] for path in nodes_df.inputFiles()} == {
        "model_id=2",
        "model_id=9",
    }
    for model_id, model in odd.models().all().items():
        assert load_model(spark, artifact_path(tmp_path, model_id)) == model
    with pytest.raises(MissingInputError, match="model_id=3"):
        read_node_tables(spark, tmp_path, [2, 3])


def test_imported_models_match_source_scores_and_decision_paths(
    spark, small_dir, tmp_path
):
    nodes_df = saved_models.outside_model_import(spark, small_dir, tmp_path)
    cards = samples.read(small_dir, "archived_profiles")
    trees = samples.read(small_dir, "outside_trees")
    expected = []
    for source in samples.read(small_dir, "outside_models").itertuples():
        raw_predictions = np.zeros(len(cards))
        visited_nodes = []
        for tree in trees[trees.model_id == source.model_id].itertuples():
            nodes_by_id = {node["id"]: node for node in tree.nodes}
            stack = [(0, np.ones(len(cards), bool))]
            while stack:
                node_id, node_mask = stack.pop()
                node = nodes_by_id[node_id]
                visited_nodes.append(
                    (tree.tree_index + 1, node_id, node["row_count"], node_mask)
                )
                if node["left_child"] < 0:
                    raw_predictions[node_mask] += tree.weight * node["prediction"]
                else:
                    left_mask = (
                        cards[source.features[node["feature_index"]]].to_numpy()
                        <= node["threshold"]
                    )
                    stack += [
                        (node["left_child"], node_mask & left_mask),
                        (node["right_child"], node_mask & ~left_mask),
                    ]
        scores = brute_force.sigmoid(2 * raw_predictions)
        for *node_fields, mask in visited_nodes:
            expected.append(
                (
                    source.model_id,
                    *node_fields,
                    int(mask.sum()),
                    scores[mask].mean() if mask.any() else None,
                )
            )
        model = load_model(spark, artifact_path(tmp_path, source.model_id))
        assert (list(model.features), model.decision_threshold) == (
            list(source.features),
            source.decision_threshold,
        )
        assert model.margins(
            [cards[name].to_numpy() for name in model.features]
        ) == pytest.approx(2 * raw_predictions)
    assert_same_rows(
        nodes_df.select(
            "model_id", "round_no", "node_id", "cover", "cards", "mean_score"
        ),
        expected,
    )


def test_rejects_model_too_large_to_broadcast(odd, monkeypatch):
    monkeypatch.setattr(models, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="tree nodes"):
        odd.models().current()


def test_features_are_matched_by_name(odd):
    _, model = odd.models().current()
    reordered_df = (
        odd.profiles().select(odd.profiles().columns[::-1]).drop("amount_sum")
    )
    assert_same_rows(
        score_cards(reordered_df, model),
        score_cards(odd.profiles(), model),
        tolerance=0,
    )


def test_schema_error_reports_missing_feature_even_if_unused(odd):
    missing_feature_df = odd.profiles().drop("amount_std")
    with pytest.raises(SchemaError, match="amount_std"):
        score_cards(missing_feature_df, odd.models().current()[1])
    with pytest.raises(SchemaError, match="amount_std"):
        build_input_vectors(missing_feature_df, odd.models().feature_lists())


def test_estimator_supports_ml_pipeline_persistence(odd, tmp_path):
    Pipeline(stages=[BoostedTreesClassifier(rounds=3, l1=2)]).save(
        str(tmp_path / "unfitted")
    )
    Pipeline.load(str(tmp_path / "unfitted")).fit(odd.profiles()).save(
        str(tmp_path / "fitted")
    )
    scored_df = PipelineModel.load(str(tmp_path / "fitted")).transform(odd.profiles())
    model = fit_model(odd.profiles(), MODEL_INPUTS, BoostingSettings(rounds=3, l1=2))
    assert_same_rows(
        scored_df,
        score_cards(odd.profiles(), model, odd.profiles().columns),
        tolerance=0,
    )


def test_estimator_supports_custom_label_column(odd):
    renamed_df = odd.profiles().withColumnRenamed("target", "is_firm")
    model = BoostedTreesClassifier(rounds=2, labelCol="is_firm").fit(renamed_df)
    assert model.trees == fit_model(
        odd.profiles(), MODEL_INPUTS, BoostingSettings(rounds=2)
    )


def test_converted_mllib_model_matches_original_scores(spark, odd):
    vectors_df = mllib_trees.with_feature_vector(odd.profiles(), MODEL_INPUTS)
    mllib_model = mllib_trees.build_mllib_classifier(
        BoostingSettings(rounds=3, learning_rate=0.3)
    ).fit(vectors_df)
    scored_df = score_cards(
        odd.profiles(), mllib_trees.from_mllib(spark, mllib_model, MODEL_INPUTS)
    ).select(CARD, "score")
    assert_same_rows(
        scored_df,
        mllib_model.transform(vectors_df).select(
            CARD, vector_to_array("probability")[1]
        ),
    )
