-- The margin, score and flag of each of the enclosing query's `profiles` under each of its `models`.
SELECT profile_key, model_id, base_margin + sum(leaf_value ORDER BY round_no) AS margin,
    1 / (1 + exp(-margin)) AS score, score >= decision_threshold AS is_business
FROM {{parts/leaves_reached}} JOIN models USING (model_id)
GROUP BY profile_key, model_id, base_margin, decision_threshold
