SELECT sector, count(DISTINCT card_number) AS cards, count(*) AS tx_count,
    coalesce(sum(transaction_amount_kzt), 0)::BIGINT AS amount_sum,
    count(DISTINCT card_number) FILTER (is_business) AS flagged_cards,
    count(*) FILTER (is_business) AS flagged_tx_count,
    coalesce(sum(transaction_amount_kzt) FILTER (is_business), 0)::BIGINT AS flagged_amount
FROM {{parts/payments}}
JOIN {{parts/scored_cards}} AS scored USING (card_number)
LEFT JOIN merchants USING (merchant_id)
WHERE scored.target = 0
GROUP BY sector
