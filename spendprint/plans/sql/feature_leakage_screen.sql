WITH ranked AS (SELECT feature AS ranking, target, value AS score FROM {{parts/feature_values}})
SELECT ranking AS feature, auc, greatest(auc, 1 - auc) AS strength, strength = 1 AS separates,
    row_number() OVER (ORDER BY strength DESC, ranking)::INTEGER AS strength_rank,
    ranking NOT IN ('mcc_7311_share', 'recurring_share') AS is_input
FROM {{parts/auc_by_ranking}}
