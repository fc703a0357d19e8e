-- Consumption by region, kind of day and hour.
-- uses: home_clean_energy
WITH hours AS (
  SELECT coalesce(region, 'Unknown') AS region, (isodow(ts) <= 5)::INT AS is_weekday, hour(ts)::INT AS hour,
    count(*) AS n_readings, count(DISTINCT home_id) AS n_homes, sum(energy) AS total_kwh
  FROM home_clean_energy LEFT JOIN home_regions USING (home_id) GROUP BY ALL
)
SELECT *, if(sum(total_kwh) OVER day < 1e-9, NULL, total_kwh / sum(total_kwh) OVER day) AS share
FROM hours WINDOW day AS (PARTITION BY region, is_weekday)
