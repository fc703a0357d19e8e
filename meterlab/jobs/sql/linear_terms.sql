-- One row per deployed linear model and feature.
SELECT home_id, unnest(features) AS feature, unnest(coefficients) AS coefficient FROM deployed_linear
