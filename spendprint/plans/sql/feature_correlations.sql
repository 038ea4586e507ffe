WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM {{parts/feature_values}}
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM ranks AS a JOIN ranks AS b ON a.card_number = b.card_number AND a.feature < b.feature
GROUP BY ALL
