-- Each home's total consumption under each job's cleaning.
-- uses: daily_clean_readings linear_clean_energy forest_clean_energy lstm_clean_energy
WITH days AS (SELECT home_id, max(reading) - min(reading) AS kwh FROM daily_clean_readings GROUP BY home_id, ts::DATE)
SELECT home_id, n_records, daily_kwh, linear_kwh, forest_kwh, lstm_kwh,
  greatest(daily_kwh, linear_kwh, forest_kwh, lstm_kwh) - least(daily_kwh, linear_kwh, forest_kwh, lstm_kwh)
    AS spread_kwh
FROM (SELECT home_id, count(*) AS n_records, fsum(energy) AS linear_kwh FROM linear_clean_energy GROUP BY home_id)
LEFT JOIN (SELECT home_id, fsum(kwh) AS daily_kwh FROM days GROUP BY home_id) USING (home_id)
LEFT JOIN (SELECT home_id, fsum(energy) AS forest_kwh FROM forest_clean_energy GROUP BY home_id) USING (home_id)
LEFT JOIN (SELECT home_id, fsum(energy) AS lstm_kwh FROM lstm_clean_energy GROUP BY home_id) USING (home_id)
