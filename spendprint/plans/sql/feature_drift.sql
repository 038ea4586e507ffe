WITH edges AS (
    SELECT feature, list(DISTINCT cut) AS cuts, count(DISTINCT cut) + 1 AS bins
    FROM {{parts/feature_deciles}}
    GROUP BY feature
), both_sides AS (
    SELECT feature, value, false AS is_current FROM {{parts/feature_values}}
    UNION ALL
    SELECT feature, value, true
    FROM (
        SELECT COLUMNS(* EXCLUDE (card_number, target))::DOUBLE
        FROM {{card_features_build}}
        WHERE card_number IS NOT NULL
    ) UNPIVOT (value FOR feature IN (COLUMNS(*)))
), binned AS (
    SELECT both_sides.*, len([cut FOR cut IN cuts IF value - cut > 1e-9]) AS bin
    FROM both_sides JOIN edges USING (feature)
), shares AS (
    SELECT feature, bins,
        count(*) FILTER (NOT is_current) + 0.5::DOUBLE AS earlier_cards,
        count(*) FILTER (is_current) + 0.5::DOUBLE AS later_cards,
        earlier_cards / sum(earlier_cards) OVER (PARTITION BY feature) AS earlier,
        later_cards / sum(later_cards) OVER (PARTITION BY feature) AS later
    FROM (SELECT feature, bins, unnest(range(bins)) AS bin FROM edges) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bins, bin
), means AS (
    SELECT feature, avg(value) FILTER (NOT is_current) AS baseline_mean, avg(value) FILTER (is_current) AS current_mean
    FROM both_sides
    GROUP BY feature
)
SELECT feature, bins::INTEGER AS bins, sum((later - earlier) * ln(later / earlier)) AS psi, baseline_mean, current_mean
FROM shares JOIN means USING (feature)
GROUP BY ALL
