"""Data quality and feature audit jobs to run before relying on a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.cluster import get_output_dir
from spendprint.columns import CARD
from spendprint.operators import feature_audit, quality
from spendprint.operators.profiles import build_card_profiles
from spendprint.operators.rule_search import find_purest_rules
from spendprint.sources import files
from spendprint.sources.payments import union_raw_payments
from spendprint.sources.warehouse import BUSINESS_TABLE, CONSUMER_TABLE, Warehouse


def transactions_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payments unchanged to ``accepted`` if valid, or to ``quarantine`` with a rejection reason.

    Returns payment count, card count and spend per class and verdict, computed from the written tables.
    """
    warehouse = Warehouse(spark, data_dir)
    payments = union_raw_payments(
        warehouse.table(BUSINESS_TABLE), warehouse.table(CONSUMER_TABLE)
    )
    output_path = output_dir or get_output_dir(spark, "validated")
    is_valid = quality.verdict() == quality.VALID_VERDICT
    accepted = files.overwrite_table(
        payments.where(is_valid), files.join(output_path, "accepted")
    )
    quarantined = files.overwrite_table(
        payments.where(~is_valid).select("*", quality.verdict()),
        files.join(output_path, "quarantine"),
    )
    return quality.summarise_validation_results(
        accepted.withColumn("verdict", F.lit(quality.VALID_VERDICT)).unionByName(
            quarantined
        )
    )


def input_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, cardinality and skew for every required column in each payment file."""
    return quality.compute_column_stats(Warehouse(spark, data_dir).payments())


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate payments inflate each card's payment count and spend."""
    return quality.summarise_duplicate_payments(Warehouse(spark, data_dir).payments())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards present in both payment files, with the label that training would assign."""
    return quality.find_label_conflicts(Warehouse(spark, data_dir).payments())


def attribute_class_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw attribute values, such as a bank or category, that occur mostly or only in one class."""
    return quality.compute_attribute_purity(Warehouse(spark, data_dir).payments())


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by univariate predictive power to detect target leakage."""
    return feature_audit.screen_for_leakage(Warehouse(spark, data_dir).profiles())


def deterministic_rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 two-condition rules with the highest purity for each class."""
    return find_purest_rules(Warehouse(spark, data_dir).profiles())


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's distribution separately for business and consumer cards."""
    return feature_audit.summarise_by_class(Warehouse(spark, data_dir).profiles())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations to identify redundant features."""
    return feature_audit.compute_correlations(Warehouse(spark, data_dir).profiles())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the archived and current card profiles."""
    warehouse = Warehouse(spark, data_dir)
    current_profiles = build_card_profiles(
        warehouse.payments().where(F.col(CARD).isNotNull())
    )
    return feature_audit.compute_drift(warehouse.profiles(), current_profiles)
