WITH inputs AS (SELECT * FROM {{parts/feature_values}} WHERE is_input),
edges AS (
    SELECT DISTINCT feature, ascending[ceil(k * len(ascending) / 255)::BIGINT] AS upper_edge
    FROM (SELECT feature, list(value ORDER BY value) AS ascending FROM inputs GROUP BY feature),
        range(1, 256) AS steps(k)
)
SELECT inputs.feature, (row_number() OVER (PARTITION BY inputs.feature ORDER BY upper_edge) - 1)::INTEGER AS bin_no,
    upper_edge, count(*) AS cards, sum(target)::BIGINT AS positives
FROM inputs ASOF JOIN edges ON inputs.feature = edges.feature AND value <= upper_edge
GROUP BY inputs.feature, upper_edge
