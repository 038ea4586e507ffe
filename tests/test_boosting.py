import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from spendprint.learning.boosting import Booster, FitSpec, fit_model, fit_models
from spendprint.learning.trees import LEAF
from spendprint.operators.quantiles import compute_distinct_cuts
from spendprint.settings import BinningSettings, BoostingSettings
from spendprint.sources.models import build_node_table
from tests import brute_force, samples
from tests.samples import MODEL_INPUTS


@pytest.fixture(scope="module")
def cards(odd_dir) -> pd.DataFrame:
    return samples.read(odd_dir, "archived_profiles")


def initial_margins(cards: pd.DataFrame) -> np.ndarray:
    return np.full(
        len(cards), math.log(cards.target.mean() / (1 - cards.target.mean()))
    )


def best_split(
    cards, margins, row_mask, cuts, l1=10, l2=10
) -> tuple[float, str | None, float | None]:
    """Return the best ``(gain, feature, threshold)`` for the cards in ``row_mask`` by exhaustive search."""
    targets = cards.target.to_numpy()
    parent_score = brute_force.regularised_leaf_score_and_value(
        targets[row_mask], margins[row_mask], l1, l2
    )[0]
    best = (1e-12, None, None)
    for feature, thresholds in cuts.items():
        values = cards[feature].to_numpy()
        for threshold in thresholds:
            child_masks = [
                row_mask & (values <= threshold),
                row_mask & (values > threshold),
            ]
            if min(mask.sum() for mask in child_masks) >= 20:
                gain = (
                    sum(
                        brute_force.regularised_leaf_score_and_value(
                            targets[mask], margins[mask], l1, l2
                        )[0]
                        for mask in child_masks
                    )
                    - parent_score
                )
                if gain > best[0] * (1 + 1e-9):
                    best = (gain, feature, threshold)
    return best


def assert_satisfies_boosting_equations(
    nodes: pd.DataFrame, cards: pd.DataFrame, settings: BoostingSettings
):
    """Check the stored node statistics against values recomputed from the cards and return the final margins."""
    targets = cards.target.to_numpy()
    margins = initial_margins(cards)
    assert nodes.base_margin.to_numpy() == pytest.approx(margins[0])
    for _, tree_nodes in nodes.sort_values(["round_no", "node_id"]).groupby("round_no"):
        tree = tree_nodes.to_dict("records")
        node_masks = brute_force.card_masks_by_node(tree, cards)
        node_stats = {
            node_id: brute_force.regularised_leaf_score_and_value(
                targets[mask], margins[mask], settings.l1, settings.l2
            )
            for node_id, mask in node_masks.items()
        }
        assert tree_nodes.leaf_value.count() <= settings.max_leaves
        assert tree_nodes.feature.nunique() <= round(
            settings.feature_fraction * len(MODEL_INPUTS)
        )
        for node_id, node in enumerate(tree):
            assert node["cover"] == node_masks[node_id].sum() >= settings.min_leaf_rows
            if node["feature"] is None:
                assert node["leaf_value"] == pytest.approx(
                    settings.learning_rate * node_stats[node_id][1], abs=1e-12
                )
                margins[node_masks[node_id]] += node["leaf_value"]
            else:
                gain = (
                    node_stats[node["left_id"]][0]
                    + node_stats[node["right_id"]][0]
                    - node_stats[node_id][0]
                )
                assert (
                    node["gain"] == pytest.approx(gain, abs=1e-10) and node["gain"] > 0
                )
    return margins


def test_regularised_stump_matches_hand_computed_values(spark):
    rows = [
        (f"{x}-{i}", int(i < positives), x)
        for x, positives in ((0, 5), (1, 45))
        for i in range(50)
    ]
    cards_df = spark.createDataFrame(rows, "card_number string, target int, x int")
    model = fit_model(cards_df, ["x"], BoostingSettings(rounds=1))
    (stump,) = model.trees
    assert (model.base_margin, stump.threshold[0], stump.cover) == (0, 0, [100, 50, 50])
    assert stump.gain[0] == pytest.approx(8.888889)
    assert stump.value == pytest.approx([0, -0.04 / 3, 0.04 / 3])


def best_gains(
    left_masks: np.ndarray, targets: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return each feature's maximum split gain under default settings. ``left_masks`` has shape (features, cuts, cards)."""
    scores = brute_force.sigmoid(margins)
    derivatives = np.column_stack(
        [scores - targets, scores * (1 - scores), np.ones(len(scores))]
    )
    left_sums = left_masks @ derivatives
    parent_sums = derivatives.sum(axis=0)

    def compute_leaf_score(sums: np.ndarray) -> np.ndarray:
        return np.maximum(abs(sums[..., 0]) - 10, 0) ** 2 / (sums[..., 1] + 10)

    meets_min_leaf_rows = np.minimum(left_sums, parent_sums - left_sums)[..., 2] >= 20
    return (
        (
            compute_leaf_score(left_sums)
            + compute_leaf_score(parent_sums - left_sums)
            - compute_leaf_score(parent_sums)
        )
        * meets_min_leaf_rows
    ).max(axis=1)


def test_respects_depth_and_leaf_limits_at_high_learning_rate(spark, odd, cards):
    settings = BoostingSettings(
        rounds=25,
        learning_rate=0.8,
        max_leaves=6,
        max_depth=4,
        l1=1,
        l2=0,
        min_leaf_rows=5,
    )
    nodes = build_node_table(
        spark, fit_model(odd.profiles(), MODEL_INPUTS, settings)
    ).toPandas()
    assert_satisfies_boosting_equations(nodes, cards, settings)
    assert (nodes.depth.max(), nodes.groupby("round_no").leaf_value.count().max()) == (
        4,
        6,
    )


def test_splits_match_greedy_search_without_feature_subsampling(spark, odd, cards):
    settings = BoostingSettings(rounds=3, max_depth=3, l1=1, l2=1, feature_fraction=1)
    nodes = build_node_table(
        spark, fit_model(odd.profiles(), MODEL_INPUTS, settings, BinningSettings(20))
    ).toPandas()
    cuts = {
        name: sorted(set(brute_force.quantile_cuts(cards[name], 20)))
        for name in MODEL_INPUTS
    }
    margins = initial_margins(cards)
    for _, tree_nodes in nodes.sort_values(["round_no", "node_id"]).groupby("round_no"):
        tree = tree_nodes.to_dict("records")
        node_masks = brute_force.card_masks_by_node(tree, cards)
        for node_id, node in enumerate(tree):
            if node["depth"] < settings.max_depth:
                _, feature, threshold = best_split(
                    cards, margins, node_masks[node_id], cuts, 1, 1
                )
                assert node["feature"] == feature and (
                    feature is None or node["threshold"] == threshold
                )
        margins += sum(
            node_masks[node_id] * node["leaf_value"]
            for node_id, node in enumerate(tree)
            if node["feature"] is None
        )


def test_model_is_independent_of_partitioning_and_other_fits_in_batch(odd):
    spec = FitSpec(MODEL_INPUTS, BoostingSettings(rounds=15))
    other_spec = FitSpec(MODEL_INPUTS[3:6], BoostingSettings(rounds=4, max_depth=2))
    repartitioned_df = odd.profiles().orderBy(F.desc("amount_mean")).repartition(5)
    assert (
        fit_models(repartitioned_df, [other_spec, spec, other_spec, other_spec])[1]
        == fit_models(odd.profiles(), [spec])[0]
    )


def test_fit_recovers_from_cache_eviction_and_cleans_up_checkpoints(spark, odd):
    spec = FitSpec(MODEL_INPUTS, BoostingSettings(rounds=30))
    cuts = compute_distinct_cuts(odd.profiles(), MODEL_INPUTS, 255)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with Booster(odd.profiles(), [spec], cuts) as booster:
        booster.grow(17)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        booster.grow()
        model = booster.model(0)
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints
    assert model == fit_models(odd.profiles(), [spec])[0]


def test_model_predicts_prior_when_no_split_has_positive_gain(odd, cards):
    model = fit_model(odd.profiles(), MODEL_INPUTS, BoostingSettings(l1=1000))
    assert [tree.feature for tree in model.trees] == [[LEAF]]
    assert model.expected_margin == pytest.approx(initial_margins(cards)[0])


def test_missing_values_take_right_branch_in_training_and_scoring(spark):
    values = [*range(100), *[None] * 50, *[math.nan] * 50]
    rows = [
        (str(i), int(i >= 100), None if x is None else float(x))
        for i, x in enumerate(values)
    ]
    cards_df = spark.createDataFrame(rows, "card_number string, target int, x double")
    model = fit_model(cards_df, ["x"], BoostingSettings(rounds=1))
    non_missing_margin, missing_margin = model.margins([np.array([99, np.nan])])
    assert (
        model.trees[0].cover == [200, 100, 100]
        and non_missing_margin < 0 < missing_margin
    )


def test_rejects_invalid_targets_and_settings(odd):
    with pytest.raises(ValueError, match="target"):
        fit_model(
            odd.profiles().withColumn("target", F.col("target") + 1), MODEL_INPUTS
        )
    with pytest.raises(ValueError, match="rounds.*feature_fraction"):
        BoostingSettings(rounds=0, feature_fraction=1.5)
