WITH entries AS (FROM {{parts/labelled_entries}} WHERE fold IS NOT NULL),
ranked AS (
    SELECT [run_id, left_out] AS ranking, target, score
    FROM entries JOIN (SELECT DISTINCT run_id, fold AS left_out FROM entries) USING (run_id)
    WHERE fold <> left_out
), chosen AS (
    SELECT ranking[1] AS run_id, ranking[2] AS fold, threshold
    FROM {{parts/curve_by_ranking}}
    WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY ranking ORDER BY f1 DESC, threshold) = 1
)
SELECT run_id, entries.fold, threshold,
    count(*) FILTER (score >= threshold AND target = 1) AS true_positives,
    count(*) FILTER (score >= threshold AND target = 0) AS false_positives,
    count(*) FILTER (score < threshold AND target = 1) AS false_negatives,
    count(*) FILTER (score < threshold AND target = 0) AS true_negatives,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM entries JOIN chosen USING (run_id, fold)
GROUP BY run_id, entries.fold, threshold
