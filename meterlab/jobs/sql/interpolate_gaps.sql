-- Nulls bridged by straight lines, by row position.
-- uses: usable_readings
WITH cells AS (
  SELECT * FROM usable_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (reading, temperature, humidity))
), known AS (
  SELECT home_id, measure, seq, value FROM cells WHERE value IS NOT NULL
), bridged AS (
  SELECT c.row_id, c.home_id, c.ts, c.measure,
    coalesce(c.value, a.value + (b.value - a.value) * (c.seq - a.seq) / (b.seq - a.seq), a.value, b.value, 0) AS value
  FROM cells c
  ASOF LEFT JOIN known a ON a.home_id = c.home_id AND a.measure = c.measure AND a.seq < c.seq
  ASOF LEFT JOIN known b ON b.home_id = c.home_id AND b.measure = c.measure AND b.seq > c.seq
)
SELECT row_id, home_id, ts, max(value) FILTER (measure = 'reading') AS reading,
  max(value) FILTER (measure = 'temperature') AS temperature, max(value) FILTER (measure = 'humidity') AS humidity
FROM bridged GROUP BY ALL
