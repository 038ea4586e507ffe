SELECT target,
    CASE WHEN card_number IS NULL OR replace(card_number, ' ', '') = '' THEN 'missing_card'
        WHEN transaction_timestamp IS NULL THEN 'missing_time'
        WHEN transaction_amount_kzt IS NULL THEN 'missing_amount'
        WHEN mcc IS NULL OR NOT regexp_full_match(mcc, '[0-9]{4}') THEN 'bad_mcc'
        ELSE 'ok' END AS verdict,
    count(*) AS tx_count, count(DISTINCT card_number) AS cards,
    coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum
FROM {{parts/payments}}
GROUP BY ALL
