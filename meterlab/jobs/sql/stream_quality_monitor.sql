-- Daily counts of bad values and faults per region.
-- uses: parsed_records
SELECT coalesce(region, 'Unknown') AS region, ts::DATE AS day, count(*) AS n_records,
  count(*) FILTER (ts_source != 'full') AS n_bad_time, count(*) FILTER (reading_strict IS NULL) AS n_bad_reading,
  count(*) FILTER (temperature_strict IS NULL OR humidity_strict IS NULL) AS n_bad_weather,
  count(*) FILTER (is_faulty) AS n_faulty
FROM parsed_records LEFT JOIN home_regions ON home_regions.home_id = home_raw GROUP BY ALL
