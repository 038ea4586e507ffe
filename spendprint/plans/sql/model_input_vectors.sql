SELECT model_id, card_number, target, list(value ORDER BY feature_index) AS inputs
FROM {{parts/stored_features}} JOIN {{parts/feature_values}} USING (feature)
GROUP BY ALL
