-- The register's range and the mean weather per home and day.
-- uses: usable_readings
SELECT home_id, ts::DATE AS day, count(*) AS n_readings, max(reading) - min(reading) AS daily_consumption,
  avg(temperature) AS temperature, avg(humidity) AS humidity
FROM usable_readings GROUP BY ALL
