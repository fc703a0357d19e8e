-- Rows and homes left after each filter.
-- uses: usable_readings
WITH complete AS (
  SELECT * FROM usable_readings WHERE NOT is_faulty AND reading + temperature + humidity IS NOT NULL
), trainable AS (
  SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY home_id) >= 74
)
SELECT 'fetched' AS stage, count(*) AS n_rows, count(DISTINCT home_id) AS n_homes FROM meter_readings
UNION ALL SELECT 'usable', count(*), count(DISTINCT home_id) FROM usable_readings
UNION ALL SELECT 'sound', count(*), count(DISTINCT home_id) FROM usable_readings WHERE NOT is_faulty
UNION ALL SELECT 'complete', count(*), count(DISTINCT home_id) FROM complete
UNION ALL SELECT 'trainable', count(*), count(DISTINCT home_id) FROM trainable
