-- Raw records beside their parsed times and numbers.
-- uses: parse_timestamps parse_numbers
SELECT *, coalesce(home_raw, 'Unknown') AS home_id,
  coalesce(status IN ('Error', 'Disconnected', 'Power Failure'), false) AS is_faulty
FROM raw_readings JOIN parse_timestamps USING (row_id) JOIN parse_numbers USING (row_id)
