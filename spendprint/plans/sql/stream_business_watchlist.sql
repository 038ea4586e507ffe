SELECT card_number, score, tx_count, amount_sum FROM {{hidden_business_cards}}
