SELECT card_number, transaction_timestamp::DATE AS date,
    coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS daily_amount,
    count(*) AS daily_tx_count,
    max(posted_date) AS last_posted
FROM {{parts/payments}}
GROUP BY ALL
