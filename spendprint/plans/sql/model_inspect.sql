SELECT 'importance' AS section, importance_rank AS place, feature AS subject, split_count,
    NULL::TINYINT AS target, NULL::VARCHAR AS probability
FROM {{split_importance}}
WHERE model_id = (SELECT max(model_id) FROM saved_models) AND importance_rank <= 10
UNION ALL
SELECT 'prediction', place, card_number, NULL, target, printf('%.2f%%', score * 100)
FROM {{seeded_card_sample}} JOIN {{card_scoring}} USING (card_number, target)
WHERE place <= 5
