WITH checked AS (
    SELECT DISTINCT *, coalesce(NOT isnan(score) AND score BETWEEN 0 AND 1, false) AS is_valid,
        is_valid AND target IN (0, 1) AS is_labelled
    FROM score_log
)
SELECT run_id, scored_at::DATE AS date, count(*) AS entries, count(*) FILTER (NOT is_valid) AS failed,
    avg(score) FILTER (is_valid) AS mean_score,
    count(*) FILTER (is_labelled) AS labelled,
    avg(target) FILTER (is_labelled) AS positive_rate,
    avg((score - target) ** 2) FILTER (is_labelled) AS brier
FROM checked
GROUP BY ALL
