SELECT card_number, max_daily_amount, mean_daily_amount, max_tx_per_day, daily_tx_count_std, active_days
FROM {{card_features_build}}
WHERE card_number IS NOT NULL
