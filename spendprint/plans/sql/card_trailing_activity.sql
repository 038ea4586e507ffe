WITH payments AS {{transactions_enrich}},
days AS (SELECT DISTINCT card_number, date FROM payments)
SELECT days.card_number, days.date, count(*) AS tx_count_30d,
    coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum_30d,
    count(DISTINCT recent.date) AS active_days_30d,
    max(day_amount)::BIGINT AS max_daily_amount_30d,
    count(DISTINCT [merchant_id]) AS merchant_nunique_30d,
    count(*) FILTER (hour < 6) / count(*) AS night_tx_share_30d
FROM days
JOIN (
    SELECT *, coalesce(sum(transaction_amount_kzt) OVER (PARTITION BY card_number, date), 0) AS day_amount
    FROM payments
) AS recent ON recent.card_number = days.card_number AND recent.date BETWEEN days.date - 29 AND days.date
GROUP BY ALL
