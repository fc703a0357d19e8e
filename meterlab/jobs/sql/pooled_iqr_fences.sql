-- Exact fleet-wide quartiles and fences.
-- uses: measure_values
WITH quartiles AS (
  SELECT *, quantile_cont(value, 0.25) OVER (PARTITION BY measure) AS q1,
    quantile_cont(value, 0.75) OVER (PARTITION BY measure) AS q3
  FROM measure_values
), fenced AS (
  SELECT *, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence FROM quartiles
)
SELECT measure, count(*) AS n_values, q1, q3, lower_fence, upper_fence,
  count(*) FILTER (value < lower_fence - 1e-9) AS n_below, count(*) FILTER (value > upper_fence + 1e-9) AS n_above
FROM fenced GROUP BY ALL
