import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from spendprint.operators.metrics import (
    find_best_threshold,
    overall_auc,
    count_by_score,
    compute_threshold_curve,
)
from spendprint.plans.evaluation import (
    approx_auc_and_threshold,
    auc_confidence_interval,
    isotonic_score_correction,
)
from tests import brute_force, samples
from tests.comparison import assert_same_rows


def make_scores_df(spark, rows):
    return spark.createDataFrame(rows, "score double, target int")


def test_metrics_handle_tied_scores(spark):
    scores_df = make_scores_df(
        spark, [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.2, 0)]
    )
    best = find_best_threshold(count_by_score(scores_df)).first()
    assert overall_auc(scores_df) == pytest.approx(5 / 6)
    assert compute_threshold_curve(count_by_score(scores_df)).count() == 5
    assert (best.threshold, best.precision, best.recall) == (0.6, 0.75, 1.0)


def test_tie_break_prefers_lowest_threshold(spark):
    scores_df = make_scores_df(spark, [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)])
    assert find_best_threshold(count_by_score(scores_df)).first().threshold == 0.3


def test_auc_and_threshold_are_undefined_without_positives(spark):
    scores_df = make_scores_df(spark, [(0.9, 0), (0.7, 0)])
    assert overall_auc(scores_df) is None
    assert find_best_threshold(count_by_score(scores_df)).isEmpty()


def test_auc_matches_mllib(odd):
    scores_df = odd.profiles().selectExpr("CAST(tx_count AS DOUBLE) AS score", "target")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    assert overall_auc(scores_df) == pytest.approx(evaluator.evaluate(scores_df))


def write_runs(directory, runs) -> str:
    entries = {
        run_id: [(0, int(target), score) for target, score in zip(*run_data)]
        for run_id, run_data in runs.items()
    }
    return samples.write_tables(directory, {"score_log": samples.score_log(entries)})


def test_approx_auc_and_threshold_are_within_tolerance_on_edge_case_distributions(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    balanced_targets = rng.random(9000) < 0.4
    imbalanced_targets = rng.random(9000) < 0.004
    continuous_scores = brute_force.sigmoid(rng.normal(1.5 * balanced_targets, 1))
    runs = {
        1: (balanced_targets, continuous_scores),
        2: (
            imbalanced_targets,
            brute_force.sigmoid(rng.normal(3 * imbalanced_targets, 1)),
        ),
        3: (balanced_targets, 0.5 + continuous_scores * 1e-9),
        4: (
            balanced_targets,
            np.where(rng.random(9000) < 0.5, 0.625, continuous_scores),
        ),
        5: (balanced_targets, np.full(9000, 0.25)),
        6: (np.array([1, 0]), np.array([0.0, 1.0])),
    }
    data_dir = write_runs(tmp_path, {**runs, 7: ([1], [0.5]), 8: ([0], [0.5])})
    estimates = {
        row.run_id: row for row in approx_auc_and_threshold(spark, data_dir).collect()
    }

    assert set(estimates) == set(runs)
    for run_id, (targets, scores) in runs.items():
        estimate = estimates[run_id]
        actual_f1 = brute_force.f1(targets, scores, estimate.threshold)
        assert (estimate.entries, estimate.positives) == (len(targets), targets.sum())
        assert estimate.auc_estimate == pytest.approx(
            brute_force.auc(targets, scores), abs=0.001
        )
        assert estimate.f1_estimate == pytest.approx(actual_f1)
        assert (
            actual_f1
            > brute_force.f1(
                targets, scores, brute_force.best_threshold(targets, scores)
            )
            - 0.003
        )


def test_auc_interval_matches_stratified_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(1)
    targets = rng.random(700) < 0.3
    scores = brute_force.sigmoid(rng.normal(targets, 1))
    nearly_sorted_targets = np.array([0] * 9 + [1, 0] + [1] * 9)
    runs = {
        1: (targets, scores),
        2: (targets, scores.round(1)),
        3: (nearly_sorted_targets, np.arange(20) / 20),
        4: (np.sort(nearly_sorted_targets), np.arange(20) / 20),
        5: (nearly_sorted_targets, np.full(20, 0.5)),
    }
    data_dir = write_runs(
        tmp_path, {**runs, 6: (nearly_sorted_targets[1:], np.arange(19) / 20)}
    )
    intervals = auc_confidence_interval(spark, data_dir).collect()

    assert {row.run_id for row in intervals} == set(runs)
    assert_same_rows(auc_confidence_interval(spark, data_dir), intervals, tolerance=0)
    for row in intervals:
        targets, scores = runs[row.run_id]
        class_indices = [np.flatnonzero(targets == target) for target in (0, 1)]
        resamples = (
            np.concatenate(
                [rng.choice(indices, len(indices)) for indices in class_indices]
            )
            for _ in range(1500)
        )
        low, high = np.quantile(
            [
                brute_force.auc(targets[resample], scores[resample])
                for resample in resamples
            ],
            [0.025, 0.975],
        )
        assert (row.entries, row.auc) == (
            len(targets),
            pytest.approx(brute_force.auc(targets, scores)),
        )
        assert (row.auc_low, row.auc_high) == pytest.approx(
            (low, high), abs=0.2 * (high - low) + 1e-9
        )


def test_calibrated_scores_match_isotonic_regression_min_max_formula(spark, tmp_path):
    score_log = samples.edge_case_score_log().to_pandas().drop_duplicates("entry_id")
    unlabelled = [(0, None, score) for score in np.linspace(0, 1, 41)]
    runs = {
        run_id: [
            *zip(
                run_entries.run_id,
                run_entries.target.fillna(2).astype(int),
                run_entries.score,
            ),
            *unlabelled,
        ]
        for run_id, run_entries in score_log.groupby("run_id")
    }
    data_dir = samples.write_tables(tmp_path, {"score_log": samples.score_log(runs)})

    expected = []
    valid_entries = (
        samples.read(data_dir, "score_log")
        .drop_duplicates("entry_id")
        .query("0 <= score <= 1")
    )
    for _, run_entries in valid_entries.groupby("run_id"):
        score_counts = (
            run_entries[run_entries.target.isin([0, 1])]
            .groupby("score")
            .target.agg(["sum", "size"])
        )
        cum_positives, cum_counts = (
            np.append(0, score_counts[name].cumsum()) for name in ("sum", "size")
        )
        fitted_values = [
            (
                (cum_positives[i:] - cum_positives[:i, None])
                / (cum_counts[i:] - cum_counts[:i, None])
            )
            .min(axis=1)
            .max()
            for i in range(1, len(cum_counts))
        ]
        expected += zip(
            run_entries.entry_id,
            (
                np.interp(run_entries.score, score_counts.index, fitted_values)
                if fitted_values
                else [None] * len(run_entries)
            ),
        )
    assert_same_rows(
        isotonic_score_correction(spark, data_dir).select(
            "entry_id", "corrected_score"
        ),
        expected,
    )
