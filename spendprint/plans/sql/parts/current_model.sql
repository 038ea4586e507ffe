-- The saved model with the greatest id.
SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1
