SELECT card_number, mcc, count(*) AS tx_count,
    coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY card_number) AS tx_share,
    row_number() OVER (PARTITION BY card_number ORDER BY count(*) DESC, mcc NULLS LAST)::INTEGER AS category_rank
FROM {{parts/payments}}
GROUP BY card_number, mcc
