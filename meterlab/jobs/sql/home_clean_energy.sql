-- Consumption cleaned with each home's own fills and fences.
-- uses: fill_within_home
WITH deltas AS (
  SELECT row_id, home_id, ts, coalesce(temperature, 0) AS temperature, coalesce(humidity, 0) AS humidity,
    coalesce(reading - lag(reading) OVER (PARTITION BY home_id ORDER BY ts, row_id), 0) AS raw_energy
  FROM fill_within_home WHERE status IS NULL OR status NOT IN ('Error', 'Disconnected', 'Power Failure')
), fenced AS (
  SELECT *, quantile_cont(raw_energy, 0.25) OVER (PARTITION BY home_id) AS q1,
    quantile_cont(raw_energy, 0.75) OVER (PARTITION BY home_id) AS q3
  FROM deltas
)
SELECT * EXCLUDE (q1, q3), least(greatest(raw_energy, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS energy FROM fenced
