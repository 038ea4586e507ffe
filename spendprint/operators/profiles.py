"""Build one labelled behaviour profile per card.

Most cards are profiled in one shuffle and one sort. A pooled card can be a hot key with a large share
of all payments, so its payments are pre-aggregated into one *summary* per clock minute. This is
lossless: gaps are truncated to whole minutes, so every gap within a minute is 0. The number of rows
sorted per card is then bounded by the time range rather than by the card's payment volume.

Minute summaries roll up into period summaries, which can themselves be merged. This also allows
stored profiles to be updated incrementally, without rereading historical payments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendprint.cluster import materialise
from spendprint.columns import AMOUNT, CARD, CATEGORY, MERCHANT, TARGET, TIME
from spendprint.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    to_wall_clock_micros,
    month_start,
)
from spendprint.functions.payments import is_advertising, is_business, is_night
from spendprint.operators.joins import HOT_KEY_ROWS, route_by_key_size, null_safe_join
from spendprint.settings import PaymentRules

PROFILE_INPUT_COLUMNS = (CARD, TIME, AMOUNT, CATEGORY, MERCHANT, "is_recurring", TARGET)

# Payments with a null timestamp sort first and are grouped as a separate day.
_NULL_TIME_SENTINEL = -MICROS_PER_DAY

_PAYMENT_AGG_EXPRS = (
    "min(micros) AS first_micros",
    "min(if(is_business, micros, NULL)) AS first_business_micros",
    "max(micros) AS last_micros",
    "count(*) AS payments",
    "count_if(micros >= 0) AS timed",
    "count_if(is_night) AS at_night",
    "count_if(is_advertising) AS advertising",
    "count_if(is_recurring) AS recurring",
    "count(amount) AS amounts",
    "coalesce(sum(amount), 0) AS amount_sum",
    "max(amount) AS amount_max",
    "var_pop(amount) * count(amount) AS squared_deviations",
)
_SUMMARY_MERGE_EXPRS = (
    "min(first_micros) AS first_micros",
    "min(first_business_micros) AS first_business_micros",
    "max(last_micros) AS last_micros",
    "sum(payments) AS payments",
    "sum(timed) AS timed",
    "sum(at_night) AS at_night",
    "sum(advertising) AS advertising",
    "sum(recurring) AS recurring",
    "sum(amounts) AS amounts",
    "sum(amount_sum) AS amount_sum",
    "max(amount_max) AS amount_max",
    "sum(squared_deviations) AS squared_deviations",
    "sum(gap_minutes) AS gap_minutes",
)

# Feature expressions in output column order, evaluated on the summary of all of a card's payments.
_FEATURE_EXPRS = {
    "tx_count": "payments",
    "amount_sum": "amount_sum",
    "amount_mean": "try_divide(double(amount_sum), amounts)",
    "amount_max": "amount_max",
    "amount_std": "sqrt(try_divide(squared_deviations, amounts - 1))",
    "merchant_nunique": "merchants",
    "mcc_nunique": "categories",
    "mcc_7311_share": "advertising / payments",
    "night_tx_share": "at_night / payments",
    "recurring_share": "recurring / payments",
    "mean_time_diff_mins": "gap_minutes / greatest(timed - 1, 1)",
    "max_daily_amount": "largest_day_amount",
    "mean_daily_amount": "double(amount_sum) / days",
    "max_tx_per_day": "most_day_payments",
    "daily_tx_count_std": "sqrt(try_divide(abs(squared_day_payments - pow(payments, 2) / days), days - 1))",
    "active_days": "days",
    "mcc_diversity_index": "categories / payments",
    "spend_velocity_per_active_day": "double(amount_sum) / days",
}
_DAILY_METRICS = ("days", "largest_day_amount", "most_day_payments")


def build_card_profiles(
    payments: DataFrame,
    rules: PaymentRules = PaymentRules(),
    keys: Sequence[str] = (CARD,),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the target and the 18 features per card, or at the finer grain given by ``keys``.

    All payments count, including refunds and duplicates. The target comes from the earliest
    payment, with ties resolved as business. Undefined features, such as the standard deviation of a
    single amount, are 0. Payments with a null card number form one profile without daily metrics.
    """

    def profile_regular_keys(df: DataFrame) -> DataFrame:
        return _compute_features(_summarise_with_place_counts(df, rules, keys), keys)

    def profile_hot_keys(df: DataFrame) -> DataFrame:
        minutes, places = _aggregate_minutes_and_places(df, rules, keys)
        return build_profiles_from_summaries(
            summarise_by_period(minutes, keys), count_places(places, keys), keys
        )

    return route_by_key_size(
        payments, keys, profile_regular_keys, profile_hot_keys, hot_key_rows
    )


def monthly_profiles(
    payments: DataFrame,
    rules: PaymentRules = PaymentRules(),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build one profile per card and calendar month, excluding payments with a null timestamp."""
    dated_payments = payments.dropna(subset=TIME).withColumn(
        "month_start", month_start(TIME)
    )
    return build_card_profiles(
        dated_payments, rules, [CARD, "month_start"], hot_key_rows
    )


def summarise_by_minute(
    payments: DataFrame,
    rules: PaymentRules = PaymentRules(),
    keys: Sequence[str] = (CARD,),
) -> DataFrame:
    """Aggregate payments into one summary per key and clock minute."""
    minute = F.expr(f"micros div {MICROS_PER_MINUTE} AS minute")
    grouped = _prepare_summary_inputs(payments, rules, keys).groupBy(*keys, minute)
    return _aggregate(grouped, *_PAYMENT_AGG_EXPRS, "0L AS gap_minutes").drop("minute")


def summarise_by_period(minute_summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`summarise_by_minute` output from any batches into one summary per key, with daily metrics."""
    day = F.expr(f"first_micros div {MICROS_PER_DAY}")
    daily = _aggregate(
        _add_gaps_and_deviations(minute_summaries, keys).groupBy(*keys, day),
        *_SUMMARY_MERGE_EXPRS,
    )
    return _aggregate(
        daily.groupBy(*keys),
        *_SUMMARY_MERGE_EXPRS,
        "count(*) AS days",
        "max(amount_sum) AS largest_day_amount",
        "max(payments) AS most_day_payments",
        "sum(pow(payments, 2)) AS squared_day_payments",
    )


def merge_period_summaries(
    period_summaries: DataFrame, keys: Sequence[str] = (CARD,)
) -> DataFrame:
    """Merge :func:`summarise_by_period` output per key. The periods (e.g. months) must not share a day."""
    return _aggregate(
        _add_gaps_and_deviations(period_summaries, keys).groupBy(*keys),
        *_SUMMARY_MERGE_EXPRS,
        "sum(days) AS days",
        "max(largest_day_amount) AS largest_day_amount",
        "max(most_day_payments) AS most_day_payments",
        "sum(squared_day_payments) AS squared_day_payments",
    )


def get_distinct_places(
    payments: DataFrame, keys: Sequence[str] = (CARD,)
) -> DataFrame:
    """Return each key's distinct merchants and categories as ``(is_merchant, place)`` rows."""
    return _unpivot_places(payments, keys).distinct()


def find_new_places(
    payments: DataFrame, existing: DataFrame, keys: Sequence[str] = (CARD,)
) -> DataFrame:
    """Return the :func:`get_distinct_places` rows that are not in ``existing``, using one shuffle."""
    incoming = _unpivot_places(payments, keys)
    combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    # Group by both key and place so that a hot key's merchants are distributed across all tasks.
    return (
        _aggregate(combined.groupBy(*incoming.columns), "every(is_new) AS is_new")
        .where("is_new")
        .drop("is_new")
    )


def count_places(places: DataFrame, keys: Sequence[str] = (CARD,)) -> DataFrame:
    """Count ``merchants`` and ``categories`` per key in the output of :func:`get_distinct_places`."""
    return _aggregate(
        places.groupBy(*keys),
        "count_if(is_merchant) AS merchants",
        "count_if(NOT is_merchant) AS categories",
    )


def build_profiles_from_summaries(
    summaries: DataFrame, place_counts: DataFrame, keys: Sequence[str] = (CARD,)
) -> DataFrame:
    """Build profiles from one summary per key and the output of :func:`count_places`."""
    return _compute_features(
        null_safe_join(summaries, place_counts, keys, "left"), keys
    )


def minutes_since_previous_payment(keys: Sequence[str] = (CARD,)) -> Column:
    """Return each summary's gap in whole minutes since the key's previous timestamped payment, or null if none."""
    previous_micros = (
        f"max(last_micros) OVER ({_time_window_sql(keys)} AND 1 PRECEDING)"
    )
    return F.expr(_gap_minutes_sql(previous_micros, "first_micros"))


def _unpivot_places(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return payments.selectExpr(
        *keys, f"stack(2, true, {MERCHANT}, false, {CATEGORY}) AS (is_merchant, place)"
    )


def _aggregate_minutes_and_places(
    payments: DataFrame, rules: PaymentRules, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute the :func:`summarise_by_minute` output and one row per distinct place in one scan and shuffle."""
    grains = ["minute", MERCHANT, CATEGORY]
    inputs = _prepare_summary_inputs(payments, rules, keys).selectExpr(
        "*", f"micros div {MICROS_PER_MINUTE} AS minute"
    )
    grouped = inputs.groupingSets([[*keys, grain] for grain in grains], *keys, *grains)
    aggregated = materialise(
        _aggregate(
            grouped,
            *_PAYMENT_AGG_EXPRS,
            "0L AS gap_minutes",
            f"grouping({MERCHANT}) = 0 AS is_merchant",
        )
    )
    return aggregated.where("minute IS NOT NULL").drop(
        *grains, "is_merchant"
    ), aggregated.where("minute IS NULL")


def _summarise_with_place_counts(
    payments: DataFrame, rules: PaymentRules, keys: Sequence[str]
) -> DataFrame:
    """Build one summary per key, including distinct place counts, for keys that fit on one task."""
    # Ordering by day lets both windows share one sort; collect_set counts distinct values without another shuffle.
    keys_sql = ", ".join(keys)
    windowed = (
        _prepare_summary_inputs(payments, rules, keys)
        .selectExpr("*", f"micros div {MICROS_PER_DAY} AS day")
        .selectExpr(
            "*",
            f"lag(micros) OVER (PARTITION BY {keys_sql} ORDER BY day, micros) AS previous",
        )
        .selectExpr(
            "*",
            f"sum(amount) OVER (PARTITION BY {keys_sql}, day) AS day_amount",
            f"count(*) OVER (PARTITION BY {keys_sql}, day) AS day_payments",
        )
    )
    return _aggregate(
        windowed.groupBy(*keys),
        *_PAYMENT_AGG_EXPRS,
        f"sum({_gap_minutes_sql('previous', 'micros')}) AS gap_minutes",
        f"1 + count_if(previous div {MICROS_PER_DAY} < day) AS days",
        "max(coalesce(day_amount, 0)) AS largest_day_amount",
        "max(day_payments) AS most_day_payments",
        "sum(double(day_payments)) AS squared_day_payments",
        f"size(collect_set({MERCHANT})) + max(bigint({MERCHANT} IS NULL)) AS merchants",
        f"size(collect_set({CATEGORY})) + max(bigint({CATEGORY} IS NULL)) AS categories",
    )


def _prepare_summary_inputs(
    payments: DataFrame, rules: PaymentRules, keys: Sequence[str]
) -> DataFrame:
    derived_cols = {
        "amount": F.col(AMOUNT),
        "micros": F.coalesce(to_wall_clock_micros(TIME), F.lit(_NULL_TIME_SENTINEL)),
        "is_business": is_business(),
        "is_night": is_night(rules),
        "is_advertising": is_advertising(rules),
    }
    return payments.withColumns(derived_cols).select(
        *keys, MERCHANT, CATEGORY, "is_recurring", *derived_cols
    )


def _add_gaps_and_deviations(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each summary's preceding gap and squared deviation from the key's mean, making both columns additive."""
    full_window = f"OVER ({_time_window_sql(keys)} AND UNBOUNDED FOLLOWING)"
    summary_mean = "try_divide(double(amount_sum), amounts)"
    overall_mean = (
        f"try_divide(double(sum(amount_sum) {full_window}), sum(amounts) {full_window})"
    )
    return summaries.withColumns(
        {
            "gap_minutes": F.col("gap_minutes")
            + F.zeroifnull(minutes_since_previous_payment(keys)),
            "squared_deviations": F.expr(
                f"squared_deviations + amounts * pow({summary_mean} - {overall_mean}, 2)"
            ),
        }
    )


def _compute_features(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    masked_daily_metrics = {
        name: F.expr(f"if({CARD} IS NULL, NULL, {name})") for name in _DAILY_METRICS
    }
    return (
        summaries.withColumns(masked_daily_metrics)
        .selectExpr(
            *keys,
            "tinyint(first_business_micros <=> first_micros) AS target",
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()),
        )
        .na.fill(0, list(_FEATURE_EXPRS))
    )


def _time_window_sql(keys: Sequence[str]) -> str:
    """Return a partial SQL window spec over a key's summaries. The caller appends the frame's upper bound."""
    return f"PARTITION BY {', '.join(keys)} ORDER BY first_micros ROWS BETWEEN UNBOUNDED PRECEDING"


def _gap_minutes_sql(previous_micros: str, current_micros: str) -> str:
    return f"if({previous_micros} >= 0, ({current_micros} - {previous_micros}) div {MICROS_PER_MINUTE}, NULL)"


def _aggregate(grouped: GroupedData, *agg_exprs: str) -> DataFrame:
    return grouped.agg(*map(F.expr, agg_exprs))
