SELECT merchant_id, merchants.merchant_id IS NOT NULL AS is_listed, merchant_name, sector,
    count(target) AS tx_count,
    count(DISTINCT card_number) FILTER (target = 1) AS business_cards,
    count(DISTINCT card_number) FILTER (target = 0) AS consumer_cards,
    coalesce(sum(transaction_amount_kzt) FILTER (target = 1), 0)::BIGINT AS business_amount,
    coalesce(sum(transaction_amount_kzt) FILTER (target = 0), 0)::BIGINT AS consumer_amount,
    count(*) FILTER (payments.mcc <> merchants.mcc) AS mcc_mismatches,
    avg(target) AS business_share
FROM {{parts/payments}} AS payments FULL JOIN merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL
GROUP BY ALL
