WITH cuts AS (SELECT DISTINCT feature, cut FROM {{parts/feature_deciles}}),
cells AS (
    -- A value is represented by the lowest cut at or above it, which meets the same conditions.
    SELECT card_number, target, feature,
        coalesce(min(cut) FILTER (value <= cut), 'Infinity'::DOUBLE) AS value
    FROM {{parts/feature_values}} JOIN cuts USING (feature)
    GROUP BY card_number, target, feature
), cell_pairs AS (
    SELECT a.feature AS feature_a, a.value AS value_a, b.feature AS feature_b, b.value AS value_b,
        count(*) AS cards, sum(a.target) AS positives
    FROM cells AS a JOIN cells AS b ON a.card_number = b.card_number AND a.feature < b.feature
    GROUP BY ALL
), rules AS (
    SELECT feature_a, if(value_a <= a.cut, '<=', '>') AS side_a, a.cut AS cut_a,
        feature_b, if(value_b <= b.cut, '<=', '>') AS side_b, b.cut AS cut_b,
        sum(cards)::BIGINT AS cards, sum(positives) AS positives
    FROM cell_pairs JOIN cuts AS a ON a.feature = feature_a JOIN cuts AS b ON b.feature = feature_b
    GROUP BY ALL
), candidates AS (
    SELECT target::TINYINT AS target, rules.* EXCLUDE (positives),
        if(target = 1, positives, cards - positives) / cards AS purity
    FROM rules, range(2) AS targets(target)
    WHERE cards >= 20 AND cards * 100 >= (SELECT count(*) FROM archived_profiles)
)
SELECT target,
    row_number() OVER (
        PARTITION BY target ORDER BY purity DESC, cards DESC, feature_a, side_a, cut_a, feature_b, side_b, cut_b
    )::INTEGER AS place,
    * EXCLUDE (target)
FROM candidates
QUALIFY place <= 50
