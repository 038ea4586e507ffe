"""Portfolio reports built from *scored* profiles: profiles with a margin, a score and a flag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import AMOUNT, BANK, CARD, MERCHANT, TARGET
from spendprint.functions.arithmetic import total
from spendprint.functions.payments import is_business
from spendprint.functions.scores import confusion_counts
from spendprint.operators.joins import null_safe_join, skew_aware_join
from spendprint.operators.metrics import CONFUSION_COUNTS, roc_auc, count_by_score
from spendprint.operators.ordering import with_position


def is_hidden_business() -> Column:
    """Match cards with a non-null card number that are labelled consumer but flagged as business."""
    return F.col(CARD).isNotNull() & ~is_business() & F.col("is_business")


def rank_business_leads(scored_profiles: DataFrame, banks: DataFrame) -> DataFrame:
    """Return all hidden business cards with their bank, ranked by descending margin."""
    leads = scored_profiles.where(is_hidden_business()).select(
        CARD, "margin", "score", "tx_count", "amount_sum"
    )
    return (
        with_position(materialise(leads), [], [F.desc("margin"), CARD])
        .join(banks, CARD, "left")
        .select(
            CARD,
            F.col("position").alias("lead_rank"),
            "score",
            "tx_count",
            "amount_sum",
            BANK,
        )
    )


def performance_by_bank(scored_profiles: DataFrame, banks: DataFrame) -> DataFrame:
    """Compute confusion counts, AUC and flagged consumer spend for each issuing bank."""
    cards = materialise(
        scored_profiles.where(F.col(CARD).isNotNull())
        .join(banks, CARD, "left")
        .select(BANK, TARGET, "margin", "is_business", "amount_sum")
    )
    is_flagged = F.col("is_business")
    bank_metrics = cards.groupBy(BANK).agg(
        F.count("*").alias("cards"),
        *confusion_counts(is_flagged),
        total("amount_sum", where=is_flagged & ~is_business()).alias(
            "flagged_consumer_amount"
        ),
    )
    bank_aucs = roc_auc(count_by_score(cards, [BANK], "margin"), [BANK])
    return null_safe_join(bank_metrics, bank_aucs, [BANK]).select(
        BANK, "cards", *CONFUSION_COUNTS, "auc", "flagged_consumer_amount"
    )


def flagged_spend_by_sector(
    scored_profiles: DataFrame, payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate consumer card spend by merchant sector, both in total and for flagged cards."""
    consumers = scored_profiles.where(~is_business()).select(CARD, "is_business")
    card_merchants = (
        payments.groupBy(CARD, MERCHANT)
        .agg(F.count("*").alias("payments"), F.sum(AMOUNT).alias("amount"))
        .join(consumers, CARD)
    )
    card_sectors = (
        skew_aware_join(
            materialise(card_merchants),
            merchants.select(MERCHANT, "sector"),
            [MERCHANT],
        )
        .groupBy(CARD, "is_business", "sector")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )
    is_flagged = F.col("is_business")
    return card_sectors.groupBy("sector").agg(
        F.count("*").alias("cards"),
        total("payments").alias("tx_count"),
        total("amount").alias("amount_sum"),
        F.count_if(is_flagged).alias("flagged_cards"),
        total("payments", where=is_flagged).alias("flagged_tx_count"),
        total("amount", where=is_flagged).alias("flagged_amount"),
    )


def get_monthly_flag_transitions(scored_months: DataFrame) -> DataFrame:
    """Label each scored monthly profile by whether the card entered or left the flagged set.

    A month is ``new`` when the card has no profile in the previous calendar month.
    """
    card_window = Window.partitionBy(CARD).orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(card_window), 1) == F.col(
        "month_start"
    )
    is_flagged = F.col("is_business")
    was_flagged = F.when(is_consecutive, F.lag(is_flagged).over(card_window))
    transition = (
        F.when(was_flagged.isNull(), "new")
        .when(is_flagged == was_flagged, "same")
        .when(is_flagged, "entered")
        .otherwise("left")
    )
    return scored_months.where(F.col(CARD).isNotNull()).select(
        CARD,
        "month_start",
        "score",
        F.when(is_consecutive, F.lag("score").over(card_window)).alias(
            "previous_score"
        ),
        transition.alias("movement"),
    )
