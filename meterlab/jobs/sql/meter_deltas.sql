-- Time and consumption since each home's previous reading.
-- uses: usable_readings
SELECT row_id, home_id, ts, seq, reading, (epoch_us(ts) - epoch_us(lag(ts) OVER home)) / 1e6 AS gap_seconds,
  coalesce(reading - lag(reading) OVER home, 0) AS energy
FROM usable_readings
WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
