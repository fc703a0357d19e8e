-- Placeable records with standard dates and signed numbers.
-- uses: record_times parse_numbers
SELECT row_id, home_raw AS home_id, coalesce(standard_day + time_of_day, standard_day::TIMESTAMP) AS ts,
  if(time_of_day IS NULL, 'date', 'full') AS ts_source,
  reading_first * if(regexp_matches(reading_raw, '^[^0-9]*-[0-9]'), -1, 1) AS reading,
  temperature_first * if(regexp_matches(temperature_raw, '^[^0-9]*-[0-9]'), -1, 1) AS temperature,
  humidity_first * if(regexp_matches(humidity_raw, '^[^0-9]*-[0-9]'), -1, 1) AS humidity,
  status
FROM raw_readings JOIN record_times USING (row_id) JOIN parse_numbers USING (row_id)
WHERE home_raw IS NOT NULL AND standard_day IS NOT NULL
