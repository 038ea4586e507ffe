WITH periodic_payments AS (
    SELECT *, date_trunc('month', transaction_timestamp)::DATE AS period
    FROM {{parts/payments}}
    WHERE transaction_timestamp IS NOT NULL
)
SELECT card_number, period AS month_start, * EXCLUDE (card_number, period) FROM {{parts/profiles_by_period}}
