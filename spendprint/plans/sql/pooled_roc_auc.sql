WITH entries AS {{parts/labelled_entries}},
pooled AS (
    WITH ranked AS (SELECT run_id AS ranking, target, score FROM entries)
    SELECT ranking AS run_id, auc FROM {{parts/auc_by_ranking}}
), by_fold AS (
    WITH ranked AS (SELECT [run_id, fold] AS ranking, target, score FROM entries WHERE fold IS NOT NULL)
    SELECT ranking[1] AS run_id, count(auc) AS folds, min(auc) AS min_fold_auc, avg(auc) AS mean_fold_auc,
        max(auc) AS max_fold_auc
    FROM {{parts/auc_by_ranking}}
    GROUP BY ALL
)
SELECT run_id, count(*) AS entries, sum(target)::BIGINT AS positives, auc, coalesce(folds, 0)::INTEGER AS folds,
    min_fold_auc, mean_fold_auc, max_fold_auc
FROM entries JOIN pooled USING (run_id) LEFT JOIN by_fold USING (run_id)
GROUP BY ALL
