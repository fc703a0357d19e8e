-- Scored rows whose residual lies beyond the home's fences.
-- uses: score_linear_models
WITH quartiles AS (
  SELECT *, quantile_cont(residual, 0.25) OVER (PARTITION BY home_id) AS q1,
    quantile_cont(residual, 0.75) OVER (PARTITION BY home_id) AS q3
  FROM score_linear_models
)
SELECT * EXCLUDE (q1, q3), 'high' AS direction, q3 + 3 * (q3 - q1) AS fence FROM quartiles WHERE residual > fence + 1e-6
UNION ALL
SELECT * EXCLUDE (q1, q3), 'low', q1 - 3 * (q3 - q1) AS fence FROM quartiles WHERE residual < fence - 1e-6
