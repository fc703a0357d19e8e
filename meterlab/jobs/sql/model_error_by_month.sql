-- The deployed linear models' errors by region and month.
-- uses: score_linear_models
SELECT coalesce(region, 'Unknown') AS region, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
  count(DISTINCT home_id) AS n_homes, avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse
FROM score_linear_models LEFT JOIN home_regions USING (home_id) GROUP BY ALL
