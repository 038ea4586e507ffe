-- Each feature's value at the ascending positions k * n / 10, rounded up.
SELECT feature, decile::INTEGER AS decile, ascending[ceil(decile * len(ascending) / 10)::BIGINT] AS cut
FROM (SELECT feature, list(value ORDER BY value) AS ascending FROM {{parts/feature_values}} GROUP BY feature),
    range(1, 10) AS deciles(decile)
