WITH models AS {{parts/current_model}}, profiles AS {{parts/archived_features}}
SELECT card_number, target, margin, score, is_business
FROM {{parts/scores}} JOIN archived_profiles ON card_number = profile_key
