-- The Mann-Whitney AUC of each `ranking` in the enclosing query's `ranked` (ranking, target, score).
SELECT ranking,
    (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM (
    SELECT ranking, target,
        rank() OVER (PARTITION BY ranking ORDER BY score)
            + (count(*) OVER (PARTITION BY ranking, score) - 1) / 2 AS mean_rank
    FROM ranked
)
GROUP BY ranking
