"""Jobs that evaluate each run in the score log, using labelled entries with valid scores."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.operators import isotonic, metrics, score_runs
from spendprint.operators.score_runs import RUN
from spendprint.sources.warehouse import Warehouse


def pooled_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact pooled AUC and summary statistics of its per-fold AUCs."""
    return score_runs.compute_pooled_and_fold_auc(
        _load_labelled_entries(spark, data_dir)
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full precision-recall and ROC curves, with one point per distinct score."""
    return metrics.compute_threshold_curve(_counts(spark, data_dir), [RUN]).drop(
        "false_negatives", "true_negatives"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for each run, with its confusion matrix counts."""
    return metrics.find_best_threshold(_counts(spark, data_dir), [RUN])


def threshold_fold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate thresholds by evaluating each held-out fold at the best threshold of the other folds."""
    return score_runs.cross_validate_thresholds(_load_labelled_entries(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve by score bin."""
    return metrics.compute_calibration_curve(
        _load_labelled_entries(spark, data_dir), [RUN]
    )


def isotonic_score_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate every valid score to the observed business card rate using isotonic regression."""
    return isotonic.calibrate_scores(Warehouse(spark, data_dir).score_log())


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's business card lift by decile, from the highest scores to the lowest."""
    return metrics.compute_decile_lift(_counts(spark, data_dir), [RUN])


def approx_auc_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.002 and a near-optimal threshold. Intended for very large runs."""
    return score_runs.estimate_auc_and_threshold(
        _load_labelled_entries(spark, data_dir)
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC to distinguish real differences from noise."""
    return score_runs.bootstrap_auc_intervals(_load_labelled_entries(spark, data_dir))


def _load_labelled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_runs.get_labelled_entries(Warehouse(spark, data_dir).score_log())


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_by_score(_load_labelled_entries(spark, data_dir), [RUN])
