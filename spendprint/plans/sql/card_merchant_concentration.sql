WITH pairs AS (
    SELECT card_number, merchant_id, count(*) AS payments,
        count(*) / sum(count(*)) OVER (PARTITION BY card_number) AS share
    FROM {{parts/payments}}
    WHERE merchant_id IS NOT NULL
    GROUP BY card_number, merchant_id
), cards AS (
    SELECT card_number, count(*) AS merchant_count, count(*) FILTER (payments > 1) AS repeat_merchants,
        first(merchant_id ORDER BY payments DESC, merchant_id) AS top_merchant_id,
        max(share) AS top_share, sum(share * share) AS concentration
    FROM pairs
    GROUP BY card_number
)
SELECT cards.* EXCLUDE (concentration), merchant_name AS top_merchant_name, sector AS top_sector, concentration
FROM cards LEFT JOIN merchants ON merchant_id = top_merchant_id
