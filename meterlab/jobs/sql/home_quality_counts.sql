-- Each home's records and their flaws.
-- uses: parsed_records
SELECT home_id, count(*) AS n_records,
  count(*) FILTER (ts_source = 'date') AS n_date_only,
  count(*) FILTER (ts_source = 'fallback') AS n_fallback,
  count(*) FILTER (reading_strict IS NULL) AS n_bad_reading,
  count(*) FILTER (temperature_strict IS NULL) AS n_bad_temperature,
  count(*) FILTER (humidity_strict IS NULL) AS n_bad_humidity,
  count(*) FILTER (is_faulty) AS n_faulty,
  count(*) - count(DISTINCT [home_raw, date_raw, time_raw, reading_raw, temperature_raw, humidity_raw, status])
    AS n_repeats
FROM parsed_records GROUP BY home_id
