SELECT run_id, len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= score])::INTEGER AS band,
    count(*) AS entries, sum(target)::BIGINT AS positives, avg(score) AS mean_score, avg(target) AS positive_rate,
    avg((score - target) ** 2) AS brier
FROM {{parts/labelled_entries}}
GROUP BY run_id, band
