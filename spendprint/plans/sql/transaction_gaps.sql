SELECT card_number, row_number() OVER card AS seq_no, transaction_timestamp,
    date_sub('minute', lag(transaction_timestamp) OVER card, transaction_timestamp) AS time_diff_mins
FROM {{parts/payments}}
WINDOW card AS (PARTITION BY card_number ORDER BY transaction_timestamp NULLS FIRST)
