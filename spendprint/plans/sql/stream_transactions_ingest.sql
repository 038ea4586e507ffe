SELECT target, date, count(*) AS tx_count, coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum,
    count(*) FILTER (is_foreign) AS foreign_rows,
    count(*) FILTER (is_online) AS online_rows,
    count(*) FILTER (hour < 6) AS night_rows
FROM {{transactions_enrich}}
GROUP BY ALL
