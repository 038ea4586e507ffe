SELECT card_number, row_number() OVER (ORDER BY md5('42:' || card_number), card_number)::INTEGER AS place,
    target, tx_count, amount_sum
FROM archived_profiles
QUALIFY place <= 1000
