-- The first number and the strict number of each text.
WITH lists AS (
  SELECT row_id, [reading_raw, temperature_raw, humidity_raw] AS texts,
    [TRY_CAST(regexp_extract(text, '[0-9]+(\.[0-9]+)?') AS DOUBLE) FOR text IN texts]
      || [TRY_CAST(regexp_extract(trim(text, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
          FOR text IN texts] AS parsed,
    [if(isfinite(number), number, NULL) FOR number IN parsed] AS n
  FROM raw_readings
)
SELECT row_id, n[1] AS reading_first, n[2] AS temperature_first, n[3] AS humidity_first,
  n[4] AS reading_strict, n[5] AS temperature_strict, n[6] AS humidity_strict
FROM lists
