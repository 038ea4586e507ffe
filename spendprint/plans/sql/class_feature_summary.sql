SELECT feature, target, count(*) AS cards, avg(value) AS mean_value, coalesce(stddev_samp(value), 0) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value,
    count(*) FILTER (value = 0) / count(*) AS zero_share
FROM {{parts/feature_values}}
GROUP BY ALL
