-- One profile per card and period of the enclosing query's `periodic_payments`.
WITH gapped AS (
    SELECT *, transaction_amount_kzt AS amount,
        row_number() OVER card AS position,
        date_sub('minute', lag(transaction_timestamp) OVER card, transaction_timestamp) AS gap
    FROM periodic_payments
    WINDOW card AS (PARTITION BY card_number, period ORDER BY transaction_timestamp NULLS FIRST, target DESC)
), days AS (
    SELECT card_number, period, coalesce(sum(amount), 0) AS spend, count(*) AS payments
    FROM gapped
    GROUP BY card_number, period, transaction_timestamp::DATE
), daily AS (
    SELECT card_number, period, max(spend) AS max_spend, avg(spend) AS mean_spend,
        max(payments) AS max_payments, stddev_samp(payments) AS payments_std, count(*) AS days
    FROM days
    GROUP BY card_number, period
), totals AS (
    SELECT card_number, period,
        max(target) FILTER (position = 1) AS target,
        count(*) AS tx_count,
        coalesce(sum(amount), 0)::BIGINT AS amount_sum,
        coalesce(sum(amount) / count(amount), 0) AS amount_mean,
        coalesce(max(amount), 0) AS amount_max,
        coalesce(stddev_samp(amount), 0) AS amount_std,
        count(DISTINCT [merchant_id]) AS merchant_nunique,
        count(DISTINCT [mcc]) AS mcc_nunique,
        count(*) FILTER (mcc = '7311') / count(*) AS mcc_7311_share,
        count(*) FILTER (hour(transaction_timestamp) < 6) / count(*) AS night_tx_share,
        count(*) FILTER (is_recurring) / count(*) AS recurring_share,
        coalesce(sum(gap) / count(gap), 0) AS mean_time_diff_mins
    FROM gapped
    GROUP BY card_number, period
)
SELECT totals.*,
    coalesce(max_spend, 0)::BIGINT AS max_daily_amount,
    coalesce(mean_spend, 0) AS mean_daily_amount,
    coalesce(max_payments, 0) AS max_tx_per_day,
    coalesce(payments_std, 0) AS daily_tx_count_std,
    coalesce(days, 0) AS active_days,
    mcc_nunique / tx_count AS mcc_diversity_index,
    coalesce(amount_sum / days, 0) AS spend_velocity_per_active_day
FROM totals LEFT JOIN daily USING (card_number, period)
