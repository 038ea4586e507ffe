SELECT card_number,
    count(*) FILTER (target = 1) AS business_rows,
    count(*) FILTER (target = 0) AS consumer_rows,
    min(transaction_timestamp) FILTER (target = 1) AS first_business,
    min(transaction_timestamp) FILTER (target = 0) AS first_consumer,
    first(target ORDER BY transaction_timestamp NULLS FIRST, target DESC) AS target,
    (business_rows >= consumer_rows)::TINYINT AS majority_target
FROM {{parts/payments}}
WHERE card_number IS NOT NULL
GROUP BY card_number
HAVING business_rows > 0 AND consumer_rows > 0
