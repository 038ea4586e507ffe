SELECT model_id, feature, feature_index, count(node_id) AS split_count, count(DISTINCT round_no) AS tree_count,
    coalesce(sum(gain), 0) AS total_gain,
    row_number() OVER (PARTITION BY model_id ORDER BY count(node_id) DESC, feature)::INTEGER AS importance_rank
FROM {{parts/stored_features}} LEFT JOIN {{parts/nodes}} USING (model_id, feature)
GROUP BY model_id, feature, feature_index
