-- The on-time readings with their consumption and forward-filled weather.
-- uses: stream_meter_deltas usable_readings
SELECT row_id, home_id, ts, energy, coalesce(last_value(temperature IGNORE NULLS) OVER home, 0) AS temperature,
  coalesce(last_value(humidity IGNORE NULLS) OVER home, 0) AS humidity
FROM stream_meter_deltas JOIN usable_readings USING (row_id, home_id, ts) WHERE arrival = 'on_time'
WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
