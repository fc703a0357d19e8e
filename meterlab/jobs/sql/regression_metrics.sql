-- The deployed linear models' errors per home and split.
-- uses: home_feature_table score_linear_models
SELECT scores.home_id, split, count(*) AS n_rows, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
  if(var_pop(actual) < 1e-12, (avg(residual ** 2) < 1e-12)::INT, 1 - avg(residual ** 2) / var_pop(actual)) AS r2
FROM score_linear_models scores JOIN home_feature_table USING (row_id) GROUP BY ALL
