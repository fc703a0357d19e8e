-- Stretches of faulty readings.
-- uses: usable_readings
WITH islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY home_id, is_faulty ORDER BY seq) AS island,
    lead(ts) OVER (PARTITION BY home_id ORDER BY seq) AS next_ts
  FROM usable_readings
)
SELECT arg_min(row_id, seq) AS first_row_id, home_id, arg_min(status, seq) AS first_status, min(ts) AS start_ts,
  max(ts) AS end_ts, count(*) AS n_rows, last(next_ts ORDER BY seq) AS recovered_ts
FROM islands WHERE is_faulty GROUP BY home_id, island
