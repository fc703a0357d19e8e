-- Values filled through the whole table, and register differences clamped to pooled fences.
-- uses: parsed_records
WITH filled AS (
  SELECT row_id, home_id, ts,
    coalesce(last_value(reading_strict IGNORE NULLS) OVER earlier,
             last_value(reading_strict IGNORE NULLS) OVER later, 0) AS reading,
    coalesce(last_value(temperature_strict IGNORE NULLS) OVER earlier,
             last_value(temperature_strict IGNORE NULLS) OVER later, 0) AS temperature,
    coalesce(last_value(humidity_strict IGNORE NULLS) OVER earlier,
             last_value(humidity_strict IGNORE NULLS) OVER later, 0) AS humidity
  FROM parsed_records
  WINDOW earlier AS (ORDER BY home_raw NULLS LAST, ts, row_id),
    later AS (ORDER BY home_raw DESC NULLS FIRST, ts DESC, row_id DESC)
), deltas AS (
  SELECT *, coalesce(reading - lag(reading) OVER (PARTITION BY home_id ORDER BY ts, row_id), 0) AS delta FROM filled
), fenced AS (
  SELECT *, quantile_cont(delta, 0.25) OVER () AS q1,
    quantile_cont(delta, 0.75) OVER () AS q3
  FROM deltas
)
SELECT row_id, home_id, ts, reading, temperature, humidity,
  least(greatest(delta, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS energy
FROM fenced
