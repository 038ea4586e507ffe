"""Jobs that prepare training data: folds, samples, feature vectors, bins and candidate splits."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.cluster import get_output_dir
from spendprint.columns import CARD, FOLD, TARGET, get_input_feature_names
from spendprint.learning.scoring import build_input_vectors
from spendprint.learning.single_splits import find_best_splits
from spendprint.operators import sampling
from spendprint.operators.joins import skew_aware_join
from spendprint.operators.quantiles import compute_quantile_bins
from spendprint.sources import files
from spendprint.sources.warehouse import Warehouse


def stratified_card_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored card to one of five stratified cross-validation folds."""
    return sampling.with_stratified_folds(
        Warehouse(spark, data_dir).profiles().select(CARD, TARGET)
    )


def grouped_transaction_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign payments to five balanced folds, grouped by card so no card spans folds, and write the result.

    Returns each card's payment count, majority class and fold.
    """
    payments = Warehouse(spark, data_dir).payments()
    path = output_dir or get_output_dir(spark, "folds")
    folds = files.overwrite_table(
        sampling.assign_payment_balanced_folds(payments), files.join(path, "cards")
    )
    files.overwrite_table(
        skew_aware_join(payments, folds.select(CARD, FOLD), [CARD]),
        files.join(path, "payments"),
    )
    return folds


def seeded_card_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 1000 stored cards for model explanation or manual review."""
    cards = (
        Warehouse(spark, data_dir)
        .profiles()
        .select(CARD, TARGET, "tx_count", "amount_sum")
    )
    return sampling.sample_cards(cards, 1000).select(
        CARD, "place", TARGET, "tx_count", "amount_sum"
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for every stored card, in the feature order each saved model expects."""
    warehouse = Warehouse(spark, data_dir)
    return build_input_vectors(warehouse.profiles(), warehouse.models().feature_lists())


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each input feature into at most 255 quantile bins, with class counts per bin."""
    profiles = Warehouse(spark, data_dir).profiles()
    return compute_quantile_bins(profiles, get_input_feature_names(profiles))


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split of each input feature that best separates the classes under default regularisation."""
    profiles = Warehouse(spark, data_dir).profiles()
    return find_best_splits(profiles, get_input_feature_names(profiles))
