-- The requested homes without faulty rows: energy clamped, idle starts repaired, then smoothed.
-- uses: parsed_records
WITH filled AS (
  SELECT row_id, home_id, ts, is_faulty,
    coalesce(last_value(reading_strict IGNORE NULLS) OVER (PARTITION BY home_id ORDER BY ts, row_id),
             last_value(reading_strict IGNORE NULLS) OVER (PARTITION BY home_id ORDER BY ts DESC, row_id DESC))
               AS reading,
    coalesce(last_value(temperature_strict IGNORE NULLS) OVER earlier,
             last_value(temperature_strict IGNORE NULLS) OVER later, 0) AS temperature,
    coalesce(last_value(humidity_strict IGNORE NULLS) OVER earlier,
             last_value(humidity_strict IGNORE NULLS) OVER later, 0) AS humidity
  FROM parsed_records
  WHERE home_raw IN (SELECT home_id FROM home_requests WHERE list_name = 'forest')
  WINDOW earlier AS (ORDER BY home_raw NULLS LAST, ts, row_id),
    later AS (ORDER BY home_raw DESC NULLS FIRST, ts DESC, row_id DESC)
), deltas AS (
  SELECT *, row_number() OVER home AS seq, coalesce(reading - lag(reading) OVER home, 0) AS delta
  FROM filled WHERE NOT is_faulty
  WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
), fenced AS (
  SELECT *, quantile_cont(delta, 0.25) OVER () AS q1,
    quantile_cont(delta, 0.75) OVER () AS q3
  FROM deltas
), clamped AS (
  SELECT *, least(greatest(delta, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS kwh FROM fenced
), starts AS (
  SELECT home_id, min(seq) AS first_seq, arg_min(kwh, seq) AS first_kwh FROM clamped WHERE kwh != 0 GROUP BY home_id
)
SELECT row_id, home_id, ts, temperature, humidity,
  avg(if(first_seq > 10 AND seq < first_seq, first_kwh, kwh)) OVER (PARTITION BY home_id ORDER BY seq ROWS 2 PRECEDING)
    AS energy
FROM clamped LEFT JOIN starts USING (home_id)
