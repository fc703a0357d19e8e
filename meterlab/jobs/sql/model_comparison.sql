-- Deployed models and naive forecasts on the same test rows.
-- uses: home_feature_table score_linear_models score_forest_models
WITH forecasts AS (
  SELECT row_id, 'lag_1' AS model, lag_1 AS predicted FROM home_feature_table
  UNION ALL SELECT row_id, 'lag_24', lag_24 FROM home_feature_table
  UNION ALL SELECT row_id, 'linear', predicted FROM score_linear_models
  UNION ALL SELECT row_id, 'forest', predicted FROM score_forest_models
), errors AS (
  SELECT home_id, model, count(*) AS n_test, avg(abs(energy - predicted)) AS mae, avg((energy - predicted) ** 2) AS mse,
    var_pop(energy) AS variance
  FROM forecasts JOIN home_feature_table USING (row_id) WHERE split = 'test' GROUP BY ALL
)
SELECT home_id, model, n_test, mae, sqrt(mse) AS rmse,
  if(variance < 1e-12, (mse < 1e-12)::INT, 1 - mse / variance) AS r2,
  row_number() OVER (PARTITION BY home_id ORDER BY round(sqrt(mse), 9), model) = 1 AS is_best
FROM errors
