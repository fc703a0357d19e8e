-- Day-first timestamps and the fallback that each needed.
-- uses: record_times
SELECT row_id, coalesce(day_first + time_of_day, day_first::TIMESTAMP, TIMESTAMP '2024-02-01') AS ts,
  CASE WHEN day_first IS NULL THEN 'fallback' WHEN time_of_day IS NULL THEN 'date' ELSE 'full' END AS ts_source
FROM record_times
