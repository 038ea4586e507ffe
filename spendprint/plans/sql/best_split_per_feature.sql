WITH sides AS (
    SELECT DISTINCT feature, value AS threshold, avg(target) OVER whole AS p,
        count(*) OVER up_to AS left_cards, count(*) OVER whole - count(*) OVER up_to AS right_cards,
        sum(target) OVER up_to AS left_positives, sum(target) OVER whole - sum(target) OVER up_to AS right_positives
    FROM {{parts/feature_values}}
    WHERE is_input
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
), penalised AS (
    SELECT *,
        left_cards * p - left_positives AS left_g, right_cards * p - right_positives AS right_g,
        sign(left_g) * greatest(abs(left_g) - 10, 0) AS left_t,
        sign(right_g) * greatest(abs(right_g) - 10, 0) AS right_t,
        left_cards * p * (1 - p) + 10 AS left_h, right_cards * p * (1 - p) + 10 AS right_h
    FROM sides
), best AS (
    -- The gradients of all cards add up to 0, so together they are worth nothing.
    SELECT feature, threshold, left_t * left_t / left_h + right_t * right_t / right_h AS gain,
        left_cards, right_cards, -0.03 * left_t / left_h AS left_value, -0.03 * right_t / right_h AS right_value
    FROM penalised
    WHERE left_cards >= 20 AND right_cards >= 20 AND gain > 1e-12
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1
)
SELECT * FROM (SELECT DISTINCT feature FROM sides) LEFT JOIN best USING (feature)
