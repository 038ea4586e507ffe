"""Time-based payment features: calendar fields, gaps, and daily, rolling and hour-of-week activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.columns import AMOUNT, CARD, MERCHANT, TARGET, TIME
from spendprint.functions.arithmetic import ceil_div, total
from spendprint.functions.clock import calendar_date, iso_weekday, whole_minutes_between
from spendprint.functions.constants import both_targets
from spendprint.functions.payments import is_foreign, is_night, is_online
from spendprint.operators.grids import build_grid
from spendprint.operators.joins import HOT_KEY_ROWS, route_by_key_size
from spendprint.operators.ordering import with_position
from spendprint.operators.profiles import (
    minutes_since_previous_payment,
    summarise_by_minute,
)
from spendprint.settings import PaymentRules


def enrich_payments(
    payments: DataFrame, rules: PaymentRules = PaymentRules()
) -> DataFrame:
    """Add the hour, ISO weekday and date of the timestamp as recorded, plus the foreign and online flags."""
    return payments.withColumns(
        {
            "hour": F.hour(TIME),
            "weekday": iso_weekday(TIME),
            "date": calendar_date(TIME),
            "is_foreign": is_foreign(rules),
            "is_online": is_online(rules),
        }
    )


def payment_gaps(payments: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Number each card's payments by timestamp, nulls first, and compute the minutes since the previous one."""

    def select_gaps(df: DataFrame) -> DataFrame:
        return df.select(
            CARD,
            F.col("position").cast("bigint").alias("seq_no"),
            TIME,
            whole_minutes_between(f"{TIME}_before", TIME).alias("time_diff_mins"),
        )

    def process_ordinary_keys(df: DataFrame) -> DataFrame:
        card_window = Window.partitionBy(CARD).orderBy(TIME)
        window_cols = {
            "position": F.row_number().over(card_window),
            f"{TIME}_before": F.lag(TIME).over(card_window),
        }
        return select_gaps(df.withColumns(window_cols))

    def process_hot_keys(df: DataFrame) -> DataFrame:
        # Rows with equal timestamps are interchangeable, so the input partition id is a safe tiebreaker.
        with_partition_id = df.withColumn("split", F.spark_partition_id())
        return select_gaps(
            with_position(with_partition_id, [CARD], [TIME, "split"], maxima=[TIME])
        )

    return route_by_key_size(
        payments.select(CARD, TIME),
        [CARD],
        process_ordinary_keys,
        process_hot_keys,
        hot_key_rows,
    )


def gap_statistics(payments: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute exact per-card statistics of the whole minutes between payments, ignoring null timestamps."""

    def process_ordinary_keys(df: DataFrame) -> DataFrame:
        previous_time = F.lag(TIME).over(Window.partitionBy(CARD).orderBy(TIME))
        return _aggregate_gap_statistics(
            df.withColumn("previous", previous_time).select(
                CARD,
                whole_minutes_between("previous", TIME).alias("gap"),
                F.lit(0).alias("further_zeros"),
            )
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return _aggregate_gap_statistics(
            summarise_by_minute(df).select(
                CARD,
                minutes_since_previous_payment().alias("gap"),
                (F.col("payments") - 1).alias("further_zeros"),
            )
        )

    timestamped_payments = payments.where(F.col(TIME).isNotNull())
    return route_by_key_size(
        timestamped_payments,
        [CARD],
        process_ordinary_keys,
        process_hot_keys,
        hot_key_rows,
    )


def _aggregate_gap_statistics(df: DataFrame) -> DataFrame:
    """Aggregate gaps per card. Each row represents one ``gap``, if not null, plus ``further_zeros`` gaps of 0."""
    gap, weight = F.col("gap"), F.col("times")
    weighted_gaps = df.select(
        CARD,
        F.inline(
            F.array(
                F.struct(gap, F.lit(1).alias("times")),
                F.struct(F.lit(0).alias("gap"), F.col("further_zeros").alias("times")),
            )
        ),
    ).where(gap.isNotNull() & (weight > 0))
    cumulative_window = (
        Window.partitionBy(CARD).orderBy(gap).rowsBetween(Window.unboundedPreceding, 0)
    )
    card_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = weighted_gaps.withColumns(
        {
            "reached": F.sum(weight).over(cumulative_window),
            "gaps": F.sum(weight).over(card_window),
            "minutes": F.sum(gap * weight).over(card_window),
        }
    )

    def gap_at_decile(decile: int) -> Column:
        return F.min(
            F.when(F.col("reached") >= ceil_div(F.col("gaps") * decile, 10), gap)
        )

    squared_deviations = F.sum(weight * (gap - F.col("minutes") / F.col("gaps")) ** 2)
    return with_totals.groupBy(CARD).agg(
        F.sum(weight).alias("gaps"),
        total(weight, where=gap == 0).alias("zero_gaps"),
        gap_at_decile(5).alias("median_gap"),
        gap_at_decile(9).alias("p90_gap"),
        F.max(gap).alias("max_gap"),
        (F.sum(gap * weight) / F.sum(weight)).alias("mean_gap"),
        F.zeroifnull(F.sqrt(F.try_divide(squared_deviations, F.sum(weight) - 1))).alias(
            "gap_std"
        ),
    )


def aggregate_daily_activity(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate spend, payment count and any ``extra_aggs`` per card and active day. Supports streaming input."""
    return payments.groupBy(CARD, calendar_date(TIME).alias("date")).agg(
        total(AMOUNT).alias("daily_amount"),
        F.count("*").alias("daily_tx_count"),
        *extra_aggs,
    )


def compute_daily_statistics(daily_activity: DataFrame) -> DataFrame:
    """Compute the five daily features for each non-null card from the output of :func:`aggregate_daily_activity`.

    Days without a payment are excluded rather than counted as zero.
    """
    return (
        daily_activity.dropna(subset=CARD)
        .groupBy(CARD)
        .agg(
            F.max("daily_amount").alias("max_daily_amount"),
            F.avg("daily_amount").alias("mean_daily_amount"),
            F.max("daily_tx_count").alias("max_tx_per_day"),
            F.zeroifnull(F.stddev_samp("daily_tx_count")).alias("daily_tx_count_std"),
            F.count("*").alias("active_days"),
        )
    )


def compute_rolling_activity(
    payments: DataFrame, days: int = 30, rules: PaymentRules = PaymentRules()
) -> DataFrame:
    """Compute per-card metrics over a rolling window of ``days`` calendar days ending on each active day.

    Distinct merchants are counted exactly with a running sum instead of a set: a merchant contributes +1
    on the day it is paid and -1 on the day it is paid again or falls out of the window.
    """
    merchant_days = (
        payments.where(F.col(CARD).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(CARD, MERCHANT, F.unix_date(calendar_date(TIME)).alias("day"))
        .agg(
            F.count("*").alias("payments"),
            total(AMOUNT).alias("amount"),
            F.count_if(is_night(rules)).alias("at_night"),
        )
    )
    next_payment_day = F.lead("day").over(
        Window.partitionBy(CARD, MERCHANT).orderBy("day")
    )
    is_increment = F.col("change") == 1
    daily_totals = (
        merchant_days.withColumn(
            "leaves_on", F.least(next_payment_day, F.col("day") + days)
        )
        .withColumn("change", F.explode(F.lit([1, -1])))
        .groupBy(
            CARD,
            F.when(is_increment, F.col("day"))
            .otherwise(F.col("leaves_on"))
            .alias("day"),
        )
        .agg(
            F.sum("change").alias("change"),
            *(
                F.sum(F.when(is_increment, F.col(name))).alias(name)
                for name in ("payments", "amount", "at_night")
            ),
        )
    )
    cumulative_window = Window.partitionBy(CARD).orderBy("day")
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    metrics = {
        "tx_count": F.sum("payments").over(rolling_window),
        "amount_sum": F.sum("amount").over(rolling_window),
        "active_days": F.count("payments").over(rolling_window),
        "max_daily_amount": F.max("amount").over(rolling_window),
        "merchant_nunique": F.sum("change").over(cumulative_window),
        "night_tx_share": F.try_divide(
            F.sum("at_night").over(rolling_window),
            F.sum("payments").over(rolling_window),
        ),
    }
    return (
        daily_totals.select(
            CARD,
            F.date_from_unix_date("day").alias("date"),
            "payments",
            *(metric.alias(f"{name}_{days}d") for name, metric in metrics.items()),
        )
        .where(F.col("payments").isNotNull())
        .drop("payments")
    )


def aggregate_by_hour_of_week(payments: DataFrame) -> DataFrame:
    """Aggregate payments by target class and hour of the week, including hours with no payments."""
    group_keys = [TARGET, "weekday", "hour"]
    active_hours = (
        payments.where(F.col(TIME).isNotNull())
        .groupBy(TARGET, iso_weekday(TIME).alias("weekday"), F.hour(TIME).alias("hour"))
        .agg(
            F.count("*").alias("tx_count"),
            F.count_distinct(CARD).alias("cards"),
            total(AMOUNT).alias("amount_sum"),
        )
    )
    all_hours = build_grid(
        payments.sparkSession,
        target=both_targets(),
        weekday=range(1, 8),
        hour=range(24),
    )
    class_tx_count = F.sum("tx_count").over(Window.partitionBy(TARGET))
    return (
        all_hours.join(active_hours, group_keys, "left")
        .withColumn("tx_share", F.try_divide("tx_count", class_tx_count))
        .na.fill(0)
    )
