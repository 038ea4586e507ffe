WITH models AS (FROM saved_models), profiles AS {{parts/archived_features}},
scored AS MATERIALIZED (
    SELECT model_id, target, margin, score, is_business,
        arg_max(is_business, model_id) OVER (PARTITION BY card_number) AS flagged_by_current
    FROM {{parts/scores}} JOIN archived_profiles ON card_number = profile_key
), ranked AS (SELECT model_id AS ranking, target, margin AS score FROM scored)
SELECT model_id, auc, avg(-ln(if(target = 1, score, 1 - score))) AS log_loss,
    count(*) FILTER (is_business AND target = 1) AS true_positives,
    count(*) FILTER (is_business AND target = 0) AS false_positives,
    count(*) FILTER (NOT is_business AND target = 1) AS false_negatives,
    count(*) FILTER (NOT is_business AND target = 0) AS true_negatives,
    count(*) FILTER (is_business <> flagged_by_current) AS disagreements
FROM scored JOIN {{parts/auc_by_ranking}} ON ranking = model_id
GROUP BY ALL
