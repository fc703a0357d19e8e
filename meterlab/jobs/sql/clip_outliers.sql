-- Temperatures clamped to the fences of their region and month of the year.
-- uses: usable_readings
WITH located AS (
  SELECT row_id, home_id, ts, coalesce(region, 'Unknown') AS region, temperature AS reported
  FROM usable_readings LEFT JOIN home_regions USING (home_id)
), fenced AS (
  SELECT *, quantile_cont(reported, 0.25) OVER season AS q1, quantile_cont(reported, 0.75) OVER season AS q3
  FROM located WINDOW season AS (PARTITION BY region, month(ts))
)
SELECT * EXCLUDE (q1, q3),
  if(reported IS NULL, NULL, least(greatest(reported, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1))) AS temperature
FROM fenced
