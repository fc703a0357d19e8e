-- The sequence job's inputs on each home's 0..1 scale.
-- uses: lstm_clean_energy
SELECT row_id, home_id, ts,
  coalesce((energy - min(energy) OVER home) / nullif(max(energy) OVER home - min(energy) OVER home, 0), 0) AS energy,
  coalesce((temperature - min(temperature) OVER home)
    / nullif(max(temperature) OVER home - min(temperature) OVER home, 0), 0)
    AS temperature,
  coalesce((humidity - min(humidity) OVER home) / nullif(max(humidity) OVER home - min(humidity) OVER home, 0), 0)
    AS humidity
FROM lstm_clean_energy
WINDOW home AS (PARTITION BY home_id)
QUALIFY count(*) OVER home >= 124
