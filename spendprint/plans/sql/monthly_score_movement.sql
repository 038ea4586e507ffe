WITH months AS MATERIALIZED (
    SELECT row_number() OVER () AS profile_key, * FROM {{card_monthly_features}} WHERE card_number IS NOT NULL
), models AS {{parts/current_model}},
profiles AS (SELECT * EXCLUDE (card_number, month_start, target) FROM months),
scored AS MATERIALIZED (FROM months JOIN {{parts/scores}} USING (profile_key))
SELECT now.card_number, now.month_start, now.score, earlier.score AS previous_score,
    CASE WHEN earlier.score IS NULL THEN 'new'
        WHEN now.is_business AND NOT earlier.is_business THEN 'entered'
        WHEN earlier.is_business AND NOT now.is_business THEN 'left'
        ELSE 'same' END AS movement
FROM scored AS now
LEFT JOIN scored AS earlier
    ON earlier.card_number = now.card_number AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
