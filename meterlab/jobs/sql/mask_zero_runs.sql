-- Interval consumption with each home's idle start, if long, as null.
-- uses: meter_deltas
WITH starts AS (
  SELECT *, bool_and(energy = 0) OVER (PARTITION BY home_id ORDER BY seq) AS is_idle FROM meter_deltas
)
SELECT row_id, home_id, ts,
  if(is_idle AND count(*) FILTER (is_idle) OVER (PARTITION BY home_id) >= 10, NULL, energy) AS energy
FROM starts
