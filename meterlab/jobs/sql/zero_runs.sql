-- Stretches of ten or more readings without consumption.
-- uses: meter_deltas
WITH islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY home_id, energy = 0 ORDER BY seq) AS island,
    max(seq) OVER (PARTITION BY home_id) AS last_seq
  FROM meter_deltas
)
SELECT arg_min(row_id, seq) AS first_row_id, home_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
  min(seq) = 1 AS is_leading, max(seq) = max(last_seq) AS is_open
FROM islands WHERE energy = 0 GROUP BY home_id, island HAVING count(*) >= 10
