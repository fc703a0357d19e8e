-- Registers filled within their home and clamped to its own fences.
-- uses: conform_readings
WITH filled AS (
  SELECT *,
    coalesce(last_value(reading IGNORE NULLS) OVER (PARTITION BY home_id ORDER BY ts, row_id),
             last_value(reading IGNORE NULLS) OVER (PARTITION BY home_id ORDER BY ts DESC, row_id DESC)) AS register
  FROM conform_readings
), fenced AS (
  SELECT *, quantile_cont(register, 0.25) OVER (PARTITION BY home_id) AS q1,
    quantile_cont(register, 0.75) OVER (PARTITION BY home_id) AS q3
  FROM filled
)
SELECT home_id, ts, least(greatest(register, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS reading, temperature, humidity
FROM fenced
