-- Each reading's arrival and, if it is on time, its consumption.
-- uses: usable_readings
WITH seen AS (
  SELECT *,
    max(ts) OVER (PARTITION BY home_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM usable_readings
), judged AS (
  SELECT *, CASE WHEN ts < latest THEN 'late' WHEN ts = latest THEN 'repeat' ELSE 'on_time' END AS arrival FROM seen
)
SELECT row_id, home_id, ts, arrival,
  if(arrival = 'on_time',
     coalesce(reading - lag(reading) OVER (PARTITION BY home_id, arrival ORDER BY row_id), 0), NULL) AS energy
FROM judged
