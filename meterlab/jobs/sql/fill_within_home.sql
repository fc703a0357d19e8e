-- Nulls filled from the same home.
-- uses: usable_readings
WITH filled AS (
  SELECT row_id, home_id, ts,
    coalesce(last_value(reading IGNORE NULLS) OVER earlier,
             last_value(reading IGNORE NULLS) OVER later) AS reading,
    coalesce(last_value(temperature IGNORE NULLS) OVER earlier,
             last_value(temperature IGNORE NULLS) OVER later) AS temperature,
    coalesce(last_value(humidity IGNORE NULLS) OVER earlier,
             last_value(humidity IGNORE NULLS) OVER later) AS humidity,
    status, list_count([r.reading, r.temperature, r.humidity]) AS n_known
  FROM usable_readings r
  WINDOW earlier AS (PARTITION BY home_id ORDER BY seq), later AS (PARTITION BY home_id ORDER BY seq DESC)
)
SELECT * EXCLUDE (n_known), (list_count([reading, temperature, humidity]) - n_known)::INT AS n_filled FROM filled
