-- The tenth row of each run of on-time readings without consumption.
-- uses: stream_meter_deltas
WITH runs AS (
  SELECT *, count(*) FILTER (energy != 0) OVER (PARTITION BY home_id ORDER BY row_id) AS run
  FROM stream_meter_deltas WHERE arrival = 'on_time'
)
SELECT row_id, home_id, ts, min(ts) OVER (PARTITION BY home_id, run) AS start_ts
FROM runs WHERE energy = 0 QUALIFY row_number() OVER (PARTITION BY home_id, run ORDER BY row_id) = 10
