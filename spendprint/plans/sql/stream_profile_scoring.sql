SELECT card_number, (SELECT max(model_id) FROM saved_models) AS model_id, score, is_business FROM {{card_scoring}}
