-- Registers filled forward through the whole table and clamped to pooled fences.
-- uses: parsed_records
WITH filled AS (
  SELECT *,
    coalesce(last_value(reading_first IGNORE NULLS) OVER (ORDER BY home_raw NULLS LAST, ts, row_id), 0) AS register
  FROM parsed_records
), fenced AS (
  SELECT *, quantile_cont(register, 0.25) OVER () AS q1,
    quantile_cont(register, 0.75) OVER () AS q3
  FROM filled
)
SELECT row_id, home_id, ts, least(greatest(register, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) AS reading,
  temperature_first AS temperature, humidity_first AS humidity
FROM fenced
