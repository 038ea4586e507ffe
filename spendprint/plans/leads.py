"""Jobs that use raw payments and the current model to identify consumer cards used for business."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.columns import CARD, TARGET
from spendprint.learning.scoring import score_cards
from spendprint.operators import portfolio
from spendprint.operators.profiles import build_card_profiles, monthly_profiles
from spendprint.operators.spending import get_primary_banks
from spendprint.sources.warehouse import Warehouse


def hidden_business_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all consumer cards flagged for business use, with their spend and primary bank."""
    payments, scored_cards = _load_payments_and_score_cards(Warehouse(spark, data_dir))
    return portfolio.rank_business_leads(scored_cards, get_primary_banks(payments))


def bank_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model performance and flagged consumer spend per issuing bank."""
    payments, scored_cards = _load_payments_and_score_cards(Warehouse(spark, data_dir))
    return portfolio.performance_by_bank(scored_cards, get_primary_banks(payments))


def hidden_spend_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend on flagged consumer cards by merchant sector."""
    warehouse = Warehouse(spark, data_dir)
    payments, scored_cards = _load_payments_and_score_cards(warehouse)
    return portfolio.flagged_spend_by_sector(
        scored_cards, payments, warehouse.merchants()
    )


def monthly_score_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card by month and mark changes in its business-use flag."""
    warehouse = Warehouse(spark, data_dir)
    _, model = warehouse.models().current()
    profiles = monthly_profiles(warehouse.payments().dropna(subset=CARD))
    return portfolio.get_monthly_flag_transitions(
        score_cards(profiles, model, [CARD, "month_start"])
    )


def _load_payments_and_score_cards(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    _, model = warehouse.models().current()
    payments = warehouse.payments().dropna(subset=CARD)
    return payments, score_cards(
        build_card_profiles(payments), model, [CARD, TARGET, "tx_count", "amount_sum"]
    )
