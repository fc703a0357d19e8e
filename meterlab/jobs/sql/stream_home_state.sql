-- Each home's latest status and last good register.
-- uses: usable_readings
SELECT home_id, count(*) AS n_readings, max(ts) AS last_ts, last(status ORDER BY seq) AS last_status,
  max(ts) FILTER (reading IS NOT NULL AND NOT is_faulty) AS good_ts,
  last(reading ORDER BY seq) FILTER (reading IS NOT NULL AND NOT is_faulty) AS good_reading
FROM usable_readings GROUP BY home_id
