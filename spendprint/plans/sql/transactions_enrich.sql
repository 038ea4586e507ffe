SELECT card_number, transaction_timestamp, transaction_amount_kzt, mcc, merchant_id, channel, country,
    tokenized, is_recurring, bank_name, target,
    hour(transaction_timestamp)::INTEGER AS hour,
    isodow(transaction_timestamp)::INTEGER AS weekday,
    transaction_timestamp::DATE AS date,
    country <> 'Kazakhstan' AS is_foreign,
    channel = 'online' AS is_online
FROM {{parts/payments}}
