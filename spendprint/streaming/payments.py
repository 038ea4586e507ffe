"""Streaming payment jobs: ingestion with enrichment, daily activity aggregation and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendprint.columns import AMOUNT, CARD, POSTED, TARGET, TIME
from spendprint.functions.arithmetic import int_div, total
from spendprint.functions.clock import to_wall_clock_micros
from spendprint.operators.activity import aggregate_daily_activity, enrich_payments
from spendprint.operators.ordering import preceding_rows_window
from spendprint.settings import PaymentRules
from spendprint.sources.batch_tables import KeyedTable
from spendprint.streaming.sinks import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    append_rows,
    start_foreach_batch,
    table_path,
    upsert_aggregates,
)


def start_ingest(
    payments: DataFrame,
    folder: str,
    rules: PaymentRules = PaymentRules(),
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Enrich labelled payments and append them to a single table."""
    return append_rows(enrich_payments(payments, rules), folder, trigger)


def summarise_ingest(
    enriched_df: DataFrame, rules: PaymentRules = PaymentRules()
) -> DataFrame:
    """Compute control totals for the ingested table by target class and date."""
    return enriched_df.groupBy(TARGET, "date").agg(
        F.count("*").alias("tx_count"),
        total(AMOUNT).alias("amount_sum"),
        F.count_if("is_foreign").alias("foreign_rows"),
        F.count_if("is_online").alias("online_rows"),
        F.count_if(F.col("hour") < rules.night_ends_at_hour).alias("night_rows"),
    )


def start_daily_activity(
    payments: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain the spend, payment count and latest posting date per card and day."""
    daily_activity = aggregate_daily_activity(
        payments, F.max(POSTED).alias("last_posted")
    )
    return upsert_aggregates(daily_activity, [CARD, "date"], folder, trigger)


def start_burst_detection(
    payments: DataFrame,
    folder: str,
    max_gap: timedelta = timedelta(minutes=30),
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Maintain a table of bursts: sessions of two or more payments on a card with gaps of at most ``max_gap``.

    Single payments are also stored, because a late-arriving payment may merge them into a burst.
    Spark's session windows would require a watermark, which would drop such late data.
    """
    schema = _aggregate_by_interval(payments, max_gap).schema
    table = KeyedTable(
        payments.sparkSession, table_path(folder), schema, [CARD, "burst_start"]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Bursts only grow, so skip those that ended more than max_gap before the batch's earliest payment.
        cutoff = batch_df.agg((F.min(TIME) - F.lit(max_gap)).cast("string")).first()[0]
        candidate_bursts = table.read(
            F.col("burst_end") >= F.lit(cutoff).cast("timestamp_ntz")
        )
        existing_df = candidate_bursts.join(
            batch_df.select(CARD).distinct(), CARD, "left_semi"
        )
        changes = _compute_burst_changes(
            existing_df, _aggregate_by_interval(batch_df, max_gap), max_gap
        )
        table.upsert(batch_id, changes, remove_when=F.col("is_absorbed"))

    query = start_foreach_batch(
        payments.select(CARD, TIME, AMOUNT), process_batch, folder, trigger
    )
    return LiveTable(query, lambda: table.read().where(F.col("tx_count") > 1))


def _aggregate_by_interval(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate each card's payments into tumbling windows of length ``max_gap``.

    Payments in one window always belong to the same burst. The number of rows per card is bounded
    by the time range, regardless of payment volume.
    """
    interval = int_div(to_wall_clock_micros(TIME), max_gap // timedelta(microseconds=1))
    return (
        payments.where(F.col(CARD).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(CARD, interval.alias("interval"))
        .agg(
            F.min(TIME).alias("burst_start"),
            F.max(TIME).alias("burst_end"),
            F.count("*").alias("tx_count"),
            total(AMOUNT).alias("amount_sum"),
        )
        .drop("interval")
    )


def _compute_burst_changes(
    existing_df: DataFrame, new_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the bursts created or extended by new intervals, plus the existing bursts merged into them."""
    intervals = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    start = F.col("burst_start")
    is_new = F.col("is_new")
    starts_burst = F.col("opens")
    preceding_window = preceding_rows_window([CARD], [start, is_new])
    gap = start - F.max("burst_end").over(preceding_window)
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    burst_window = Window.partitionBy(CARD, "burst_no")
    return (
        intervals.withColumn("opens", gap.isNull() | (gap > F.lit(max_gap)))
        .withColumn("burst_no", F.count_if(starts_burst).over(running_window))
        .select(
            CARD,
            start,
            F.max("burst_end").over(burst_window).alias("burst_end"),
            F.sum("tx_count").over(burst_window).alias("tx_count"),
            F.sum("amount_sum").over(burst_window).alias("amount_sum"),
            (starts_burst & F.bool_or(is_new).over(burst_window)).alias("is_changed"),
            (~starts_burst & ~is_new).alias("is_absorbed"),
        )
        .where(F.col("is_changed") | F.col("is_absorbed"))
    )
