WITH placed AS (
    SELECT *, sum(target) OVER run AS run_positives, avg(target) OVER run AS run_rate,
        1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1) // count(*) OVER run AS decile
    FROM {{parts/labelled_entries}}
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, decile::INTEGER AS decile, count(*) AS entries, sum(target)::BIGINT AS positives,
    min(score) AS min_score,
    sum(sum(target)) OVER (PARTITION BY run_id ORDER BY decile) / nullif(run_positives, 0) AS captured_share,
    avg(target) / nullif(run_rate, 0) AS lift
FROM placed
GROUP BY run_id, decile, run_positives, run_rate
