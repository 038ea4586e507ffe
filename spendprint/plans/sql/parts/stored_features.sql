-- One row per saved model and entry of its feature list.
SELECT model_id, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_index
FROM saved_models
