-- Constant fills, register differences clamped to pooled fences, and no negative consumption.
-- uses: parsed_records
WITH filled AS (
  SELECT row_id, home_id, if(ts_source = 'full', ts, TIMESTAMP '2024-02-01') AS ts,
    coalesce(reading_strict, 0) AS reading,
    coalesce(temperature_strict, 25) AS temperature, coalesce(humidity_strict, 50) AS humidity
  FROM parsed_records
), deltas AS (
  SELECT *, coalesce(reading - lag(reading) OVER (PARTITION BY home_id ORDER BY ts, row_id), 0) AS delta FROM filled
), fenced AS (
  SELECT *, quantile_cont(delta, 0.25) OVER () AS q1,
    quantile_cont(delta, 0.75) OVER () AS q3
  FROM deltas
)
SELECT row_id, home_id, ts, temperature, humidity,
  least(greatest(delta, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS energy
FROM fenced WHERE energy >= 0
