SELECT card_number, target, ((row_number() OVER (PARTITION BY target ORDER BY card_number) - 1) % 5)::INTEGER AS fold
FROM archived_profiles
