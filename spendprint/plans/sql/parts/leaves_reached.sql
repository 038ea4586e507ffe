-- The leaf that each of the enclosing query's `profiles` reaches in every tree of its `models`.
-- A profile has a `profile_key` and otherwise only features.
WITH RECURSIVE all_nodes AS {{parts/nodes}},
profile_values AS MATERIALIZED (
    FROM (SELECT profile_key, COLUMNS(* EXCLUDE (profile_key))::DOUBLE FROM profiles)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (profile_key))))
), walk AS (
    SELECT profile_key, model_id, round_no, 0 AS node_id FROM profiles, models JOIN model_trees USING (model_id)
    UNION ALL
    SELECT profile_key, model_id, round_no, if(value <= threshold, left_id, right_id)
    FROM walk JOIN all_nodes USING (model_id, round_no, node_id) JOIN profile_values USING (profile_key, feature)
)
SELECT profile_key, model_id, round_no, leaf_value
FROM walk JOIN all_nodes USING (model_id, round_no, node_id)
WHERE feature IS NULL
