-- Every numbered card of the payments with its profile, its main bank and the current model's verdict.
WITH cards AS MATERIALIZED (FROM {{card_features_build}} WHERE card_number IS NOT NULL),
models AS {{parts/current_model}},
profiles AS (SELECT card_number AS profile_key, * EXCLUDE (card_number, target) FROM cards),
banks AS (
    SELECT card_number, bank_name
    FROM {{parts/payments}}
    WHERE bank_name IS NOT NULL
    GROUP BY card_number, bank_name
    QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY count(*) DESC, bank_name) = 1
)
SELECT cards.*, bank_name, margin, score, is_business
FROM cards JOIN {{parts/scores}} ON card_number = profile_key LEFT JOIN banks USING (card_number)
