WITH ranked AS (SELECT run_id AS ranking, target, score FROM {{parts/labelled_entries}})
SELECT ranking AS run_id, threshold, "precision", recall, f1, true_positives, false_positives,
    positives - true_positives AS false_negatives, negatives - false_positives AS true_negatives
FROM {{parts/curve_by_ranking}}
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY ranking ORDER BY f1 DESC, threshold) = 1
