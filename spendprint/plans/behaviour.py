"""Jobs that compute card usage metrics beyond the standard profile."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.operators import activity, profiles, sketches, spending
from spendprint.sources.warehouse import Warehouse


def transactions_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its label, calendar fields, and foreign and online flags."""
    return activity.enrich_payments(Warehouse(spark, data_dir).payments())


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's payments chronologically and compute the minutes since the previous payment."""
    return activity.payment_gaps(Warehouse(spark, data_dir).payments())


def card_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and payment count per card and active day."""
    return activity.aggregate_daily_activity(Warehouse(spark, data_dir).payments())


def card_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's daily volume and variability, avoiding the sort that a full profile requires."""
    return activity.compute_daily_statistics(card_daily_activity(spark, data_dir))


def card_gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th percentile, maximum and dispersion of the time between each card's payments."""
    return activity.gap_statistics(Warehouse(spark, data_dir).payments())


def card_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day activity per card and active day, for point-in-time correct features."""
    return activity.compute_rolling_activity(Warehouse(spark, data_dir).payments())


def class_weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business and consumer payments by weekday and hour to validate the night cut-off."""
    return activity.aggregate_by_hour_of_week(Warehouse(spark, data_dir).payments())


def card_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per card and calendar month for backtesting and trend analysis."""
    return profiles.monthly_profiles(Warehouse(spark, data_dir).payments())


def card_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's foreign, online, weekend and wallet shares, which the standard profile omits."""
    return spending.compute_usage_shares(Warehouse(spark, data_dir).payments())


def card_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's share of payments in every merchant category it uses."""
    return spending.compute_category_shares(Warehouse(spark, data_dir).payments())


def card_merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's merchant concentration, with the name and sector of its top merchant."""
    warehouse = Warehouse(spark, data_dir)
    return spending.compute_merchant_concentration(
        warehouse.payments(), warehouse.merchants()
    )


def merchant_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business and consumer activity per merchant and reconcile it with the merchant table."""
    warehouse = Warehouse(spark, data_dir)
    return spending.compute_merchant_class_mix(
        warehouse.payments(), warehouse.merchants()
    )


def approx_card_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's distinct merchant and category counts using constant memory per card."""
    return sketches.estimate_card_diversity(Warehouse(spark, data_dir).payments())


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per class and merchant category, by month and overall."""
    return sketches.estimate_distinct_cards(Warehouse(spark, data_dir).payments())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of payment amounts per class and merchant category."""
    return sketches.estimate_amount_quantiles(Warehouse(spark, data_dir).payments())


def heavy_cards_and_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as pooled cards and large chains, with at least 0.1% of all payments."""
    return sketches.find_heavy_hitters(Warehouse(spark, data_dir).payments())
