-- Missing weather filled through the whole table.
-- uses: usable_readings
SELECT row_id, home_id, ts,
  coalesce(last_value(temperature IGNORE NULLS) OVER earlier, last_value(temperature IGNORE NULLS) OVER later)
    AS temperature,
  coalesce(last_value(humidity IGNORE NULLS) OVER earlier, last_value(humidity IGNORE NULLS) OVER later) AS humidity
FROM usable_readings
WINDOW earlier AS (ORDER BY home_id, seq), later AS (ORDER BY home_id DESC, seq DESC)
