-- Consumption by region and month.
-- uses: home_days
SELECT coalesce(region, 'Unknown') AS region, date_trunc('month', day)::DATE AS month_start,
  count(DISTINCT home_id) AS n_homes, count(*) AS n_home_days, sum(kwh) AS total_kwh, median(kwh) AS median_daily_kwh,
  avg(temperature) AS mean_temperature
FROM home_days LEFT JOIN home_regions USING (home_id) GROUP BY ALL
