-- The 24 scaled rows before each row, and its scaled energy.
-- uses: scaled_series
SELECT row_id, home_id, ts,
  list([energy, temperature, humidity])
    OVER (PARTITION BY home_id ORDER BY ts, row_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x,
  energy AS y
FROM scaled_series QUALIFY len(x) = 24
