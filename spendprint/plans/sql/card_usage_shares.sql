SELECT card_number, count(*) AS tx_count,
    count(*) FILTER (is_foreign) / count(*) AS foreign_share,
    count(*) FILTER (is_online) / count(*) AS online_share,
    count(*) FILTER (weekday IN (6, 7)) / count(*) AS weekend_share,
    count(*) FILTER (tokenized) / count(*) AS tokenized_share,
    coalesce(sum(transaction_amount_kzt) FILTER (is_foreign), 0)::BIGINT AS foreign_amount,
    coalesce(sum(transaction_amount_kzt) FILTER (is_online), 0)::BIGINT AS online_amount
FROM {{transactions_enrich}}
GROUP BY card_number
