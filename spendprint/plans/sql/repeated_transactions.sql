WITH numbered AS (
    SELECT card_number, transaction_amount_kzt, row_number() OVER (
        PARTITION BY card_number, transaction_timestamp, transaction_amount_kzt, mcc, merchant_id,
            channel, country, tokenized, is_recurring, bank_name
    ) AS copy_no
    FROM {{parts/payments}}
)
SELECT card_number, count(*) AS tx_count,
    count(*) FILTER (copy_no = 2) AS repeated_payments,
    count(*) FILTER (copy_no > 1) AS surplus_rows,
    coalesce(sum(transaction_amount_kzt) FILTER (copy_no > 1), 0)::BIGINT AS surplus_amount,
    count(*) FILTER (copy_no > 1) / count(*) AS surplus_share
FROM numbered
GROUP BY card_number
HAVING max(copy_no) > 1
