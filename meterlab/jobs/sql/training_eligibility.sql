-- The samples that each model would get from each home.
-- uses: linear_clean_energy forest_clean_energy lstm_clean_energy
WITH sizes AS (
  SELECT home_id, 'linear' AS model, count(*) AS n_rows, 74 AS needed FROM linear_clean_energy GROUP BY home_id
  UNION ALL SELECT home_id, 'forest', count(*), 74 FROM forest_clean_energy GROUP BY home_id
  UNION ALL SELECT home_id, 'lstm', count(*), 124 FROM lstm_clean_energy GROUP BY home_id
)
SELECT home_id, model, n_rows, greatest(n_rows - 24, 0) AS n_samples, n_rows >= needed AS eligible,
  greatest(needed - n_rows, 0) AS rows_short
FROM sizes
