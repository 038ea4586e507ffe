"""Jobs that incrementally update a stored table with new data and return it.

Rerunning a job with the same ``output_dir`` resumes from the existing table.
"""

from pyspark.sql import DataFrame, SparkSession

from spendprint.cluster import get_output_dir
from spendprint.columns import POSTED
from spendprint.sources.warehouse import Warehouse
from spendprint.streaming import deliveries, payments, profiles, scores


def card_features_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the profile table from payments, one monthly batch at a time."""
    payments_df = Warehouse(spark, data_dir).payments([POSTED])
    return deliveries.merge_deliveries(
        payments_df, output_dir or get_output_dir(spark, "delivered-profiles")
    )


def latest_scores_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each card's latest valid score, one scoring run at a time."""
    score_log = Warehouse(spark, data_dir).score_log()
    return scores.merge_runs(
        score_log, output_dir or get_output_dir(spark, "latest-scores")
    )


def stream_transactions_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label and enrich the payment stream, append it to one table and return daily control totals."""
    stream_df = Warehouse(spark, data_dir).payment_stream()
    table = payments.start_ingest(
        stream_df, output_dir or get_output_dir(spark, "ingest")
    )
    return payments.summarise_ingest(table.when_finished())


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each card's daily spend and payment count, updating past days for late-arriving payments."""
    stream_df = Warehouse(spark, data_dir).payment_stream([POSTED])
    return payments.start_daily_activity(
        stream_df, output_dir or get_output_dir(spark, "days")
    ).when_finished()


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect payment bursts per card, such as a business paying its bills, using a 30-minute session gap."""
    stream_df = Warehouse(spark, data_dir).payment_stream()
    return payments.start_burst_detection(
        stream_df, output_dir or get_output_dir(spark, "bursts")
    ).when_finished()


def stream_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the full profile table, with exact results even when payments arrive out of order."""
    stream_df = Warehouse(spark, data_dir).payment_stream()
    return profiles.start_profiles(
        stream_df, output_dir or get_output_dir(spark, "profiles")
    ).when_finished()


def stream_business_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a watchlist of consumer cards flagged for business use, adding and removing them as payments arrive."""
    warehouse = Warehouse(spark, data_dir)
    _, model = warehouse.models().current()
    output_path = output_dir or get_output_dir(spark, "watchlist")
    return profiles.start_watchlist(
        warehouse.payment_stream(), model, output_path
    ).when_finished()


def stream_profile_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every profile in the stream with the current model."""
    warehouse = Warehouse(spark, data_dir)
    model_id, model = warehouse.models().current()
    output_path = output_dir or get_output_dir(spark, "predictions")
    return scores.start_scoring(
        warehouse.profile_stream(), model_id, model, output_path
    ).when_finished()


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track failures, mean score and accuracy of streaming predictions per run and day."""
    stream_df = Warehouse(spark, data_dir).score_stream()
    return scores.start_monitor(
        stream_df, output_dir or get_output_dir(spark, "score-monitor")
    ).when_finished()
