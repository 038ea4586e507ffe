WITH cells AS (
    SELECT (i // 168)::TINYINT AS target, (i // 24 % 7 + 1)::INTEGER AS weekday, (i % 24)::INTEGER AS hour
    FROM range(336) AS hours(i)
), counted AS (
    SELECT target, weekday, hour, count(date) AS tx_count, count(DISTINCT card_number) AS cards,
        coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum
    FROM cells LEFT JOIN {{transactions_enrich}} USING (target, weekday, hour)
    GROUP BY ALL
)
SELECT *, coalesce(tx_count / nullif(sum(tx_count) OVER (PARTITION BY target), 0), 0) AS tx_share FROM counted
