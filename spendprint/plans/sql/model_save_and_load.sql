WITH RECURSIVE all_nodes AS {{parts/nodes}},
descended AS (
    SELECT *, 0 AS depth FROM all_nodes WHERE node_id = 0
    UNION ALL
    SELECT child.*, parent.depth + 1
    FROM descended AS parent JOIN all_nodes AS child USING (model_id, round_no)
    WHERE child.node_id IN (parent.left_id, parent.right_id)
)
SELECT model_id, round_no, node_id, depth, feature, (list_position(features, feature) - 1)::INTEGER AS feature_index,
    threshold, left_id, right_id, leaf_value, cover, base_margin, decision_threshold
FROM descended JOIN saved_models USING (model_id)
