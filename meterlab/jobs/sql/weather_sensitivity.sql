-- The line and correlation of daily consumption against temperature.
-- uses: home_days
SELECT home_id, count(*) AS n_days, avg(kwh) AS mean_kwh, avg(temperature) AS mean_temperature,
  if(var_pop(temperature) < 1e-12, NULL, regr_slope(kwh, temperature)) AS slope,
  if(var_pop(temperature) < 1e-12, NULL, regr_intercept(kwh, temperature)) AS intercept,
  if(least(var_pop(temperature), var_pop(kwh)) < 1e-12, NULL, corr(kwh, temperature)) AS correlation
FROM home_days GROUP BY home_id
