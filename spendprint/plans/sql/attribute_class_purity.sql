WITH as_text AS (
    SELECT target, card_number, mcc, channel, country, bank_name,
        tokenized::VARCHAR AS tokenized, is_recurring::VARCHAR AS is_recurring
    FROM {{parts/payments}}
)
SELECT attribute, attribute_value,
    count(*) FILTER (target = 1) AS business_rows,
    count(*) FILTER (target = 0) AS consumer_rows,
    count(DISTINCT card_number) FILTER (target = 1) AS business_cards,
    count(DISTINCT card_number) FILTER (target = 0) AS consumer_cards,
    avg(target) AS business_share,
    min(target) = max(target) AS single_class
FROM as_text UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (target, card_number))))
GROUP BY ALL
