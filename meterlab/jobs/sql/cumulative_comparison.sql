-- The deployed linear models' predictions with residuals and running totals.
-- uses: score_linear_models
SELECT row_id, home_id, ts, row_number() OVER home - 1 AS sample_no, actual, predicted, residual,
  sum(actual) OVER home AS cum_actual, sum(predicted) OVER home AS cum_predicted
FROM score_linear_models
WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
