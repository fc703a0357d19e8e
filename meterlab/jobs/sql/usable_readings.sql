-- Typed readings with a home and a time; numbers that are not finite are null.
SELECT row_id, home_id, ts, if(isfinite(reading), reading, NULL) AS reading,
  if(isfinite(temperature), temperature, NULL) AS temperature, if(isfinite(humidity), humidity, NULL) AS humidity,
  status, coalesce(status IN ('Error', 'Disconnected', 'Power Failure'), false) AS is_faulty,
  row_number() OVER (PARTITION BY home_id ORDER BY ts, row_id) AS seq
FROM meter_readings WHERE home_id IS NOT NULL AND ts IS NOT NULL
