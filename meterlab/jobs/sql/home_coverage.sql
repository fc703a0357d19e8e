-- How long and how regularly each home has reported.
-- uses: meter_deltas
SELECT home_id, count(*) AS n_readings, count(DISTINCT ts) AS n_times, count(DISTINCT ts::DATE) AS n_days,
  min(ts) AS first_ts, max(ts) AS last_ts, median(gap_seconds) FILTER (gap_seconds > 0) AS median_gap_seconds,
  max(gap_seconds) FILTER (gap_seconds > 0) AS max_gap_seconds, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, ts < max(ts) OVER (PARTITION BY home_id ORDER BY row_id) AS is_late FROM meter_deltas)
GROUP BY home_id
