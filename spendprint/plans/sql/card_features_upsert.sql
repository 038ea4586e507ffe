WITH deliveries AS (
    SELECT card_number, count(DISTINCT [date_trunc('month', posted_date)])::INTEGER AS deliveries,
        max(date_trunc('month', posted_date))::DATE AS last_delivery
    FROM {{parts/payments}}
    GROUP BY card_number
)
SELECT profiles.*, deliveries, last_delivery
FROM {{card_features_build}} AS profiles
JOIN deliveries ON profiles.card_number IS NOT DISTINCT FROM deliveries.card_number
