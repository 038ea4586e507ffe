SELECT card_number, row_number() OVER (ORDER BY margin DESC, card_number) AS lead_rank, score, tx_count,
    amount_sum, bank_name
FROM {{parts/scored_cards}}
WHERE target = 0 AND is_business
