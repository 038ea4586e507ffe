WITH ranked AS (SELECT run_id AS ranking, target, score FROM {{parts/labelled_entries}})
SELECT ranking AS run_id, * EXCLUDE (ranking, positives, negatives) FROM {{parts/curve_by_ranking}}
