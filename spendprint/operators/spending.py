"""Card usage aggregations by channel, category, merchant and bank.

To limit skew, operators pre-aggregate payments by composite keys such as (card, merchant). This
spreads a hot key, such as a pooled card or a large chain, across tasks before the final aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import AMOUNT, BANK, CARD, CATEGORY, MERCHANT, TARGET
from spendprint.functions.arithmetic import fraction_where, total
from spendprint.functions.payments import is_business, is_foreign, is_online, is_weekend
from spendprint.operators.joins import skew_aware_join
from spendprint.settings import PaymentRules

USAGE_SHARE_COLUMNS = (
    "foreign_share",
    "online_share",
    "weekend_share",
    "tokenized_share",
)


def compute_usage_shares(
    payments: DataFrame, rules: PaymentRules = PaymentRules()
) -> DataFrame:
    """Compute each card's share of foreign, online, weekend and tokenized (wallet) payments."""
    return payments.groupBy(CARD).agg(
        F.count("*").alias("tx_count"),
        fraction_where(is_foreign(rules)).alias("foreign_share"),
        fraction_where(is_online(rules)).alias("online_share"),
        fraction_where(is_weekend()).alias("weekend_share"),
        fraction_where(F.col("tokenized")).alias("tokenized_share"),
        total(AMOUNT, where=is_foreign(rules)).alias("foreign_amount"),
        total(AMOUNT, where=is_online(rules)).alias("online_amount"),
    )


def compute_category_shares(payments: DataFrame) -> DataFrame:
    """Compute payment count, spend, payment share and rank for each merchant category within a card."""
    card_window = Window.partitionBy(CARD).orderBy(
        F.desc("tx_count"), F.asc_nulls_last(CATEGORY)
    )
    card_total = F.sum("tx_count").over(
        card_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        payments.groupBy(CARD, CATEGORY)
        .agg(F.count("*").alias("tx_count"), total(AMOUNT).alias("amount_sum"))
        .withColumns(
            {
                "tx_share": F.col("tx_count") / card_total,
                "category_rank": F.row_number().over(card_window),
            }
        )
    )


def compute_merchant_concentration(
    payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute each card's merchant concentration and most frequent merchant.

    ``concentration`` is the Herfindahl index of the card's payment counts: 1 for a single merchant.
    Payments with a null merchant are excluded.
    """
    tx_count = F.col("count").cast("double")
    card_stats = materialise(
        _count_by_card_and_value(payments, MERCHANT)
        .groupBy(CARD)
        .agg(
            F.count("*").alias("merchant_count"),
            F.count_if(tx_count > 1).alias("repeat_merchants"),
            _most_frequent(MERCHANT),
            (F.max(tx_count) / F.sum(tx_count)).alias("top_share"),
            (F.sum(tx_count * tx_count) / F.sum(tx_count) ** 2).alias("concentration"),
        )
    )
    return skew_aware_join(
        card_stats, merchants.select(MERCHANT, "merchant_name", "sector"), [MERCHANT]
    ).select(
        CARD,
        "merchant_count",
        "repeat_merchants",
        F.col(MERCHANT).alias("top_merchant_id"),
        "top_share",
        F.col("merchant_name").alias("top_merchant_name"),
        F.col("sector").alias("top_sector"),
        "concentration",
    )


def get_primary_banks(payments: DataFrame) -> DataFrame:
    """Return each card's most frequent bank, omitting cards whose bank is always null."""
    return (
        _count_by_card_and_value(payments, BANK).groupBy(CARD).agg(_most_frequent(BANK))
    )


def _count_by_card_and_value(payments: DataFrame, col_name: str) -> DataFrame:
    return payments.where(F.col(col_name).isNotNull()).groupBy(CARD, col_name).count()


def _most_frequent(col_name: str) -> Column:
    """Return an aggregate for the mode of (card, value) counts, breaking ties by lowest value."""
    return F.min(F.struct(-F.col("count"), col_name))[col_name].alias(col_name)


def compute_merchant_class_mix(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate business and consumer activity for every merchant found in either input.

    ``mcc_mismatches`` counts payments whose category differs from the one in the merchant table.
    """
    merchant_payments = payments.where(F.col(MERCHANT).isNotNull())
    has_card = F.col(CARD).isNotNull()
    merchant_stats = (
        merchant_payments.groupBy(MERCHANT, TARGET, CARD)
        .agg(F.count("*").alias("payments"), F.sum(AMOUNT).alias("amount"))
        .groupBy(MERCHANT)
        .agg(
            F.sum("payments").alias("tx_count"),
            F.count_if(has_card & is_business()).alias("business_cards"),
            F.count_if(has_card & ~is_business()).alias("consumer_cards"),
            total("amount", where=is_business()).alias("business_amount"),
            total("amount", where=~is_business()).alias("consumer_amount"),
            (total("payments", where=is_business()) / F.sum("payments")).alias(
                "business_share"
            ),
        )
    )
    mismatches = (
        merchant_payments.groupBy(MERCHANT, CATEGORY)
        .count()
        .join(
            merchants.select(MERCHANT, F.col(CATEGORY).alias("listed_category")),
            MERCHANT,
        )
        .where(F.col(CATEGORY) != F.col("listed_category"))
        .groupBy(MERCHANT)
        .agg(F.sum("count").alias("mcc_mismatches"))
    )
    metric_cols = (
        "tx_count",
        "business_cards",
        "consumer_cards",
        "business_amount",
        "consumer_amount",
        "mcc_mismatches",
    )
    return (
        merchants.select(
            MERCHANT, F.lit(True).alias("is_listed"), "merchant_name", "sector"
        )
        .join(merchant_stats.join(mismatches, MERCHANT, "left"), MERCHANT, "full")
        .select(
            MERCHANT,
            F.col("is_listed").isNotNull().alias("is_listed"),
            "merchant_name",
            "sector",
            *(F.zeroifnull(col_name).alias(col_name) for col_name in metric_cols),
            "business_share",
        )
    )
