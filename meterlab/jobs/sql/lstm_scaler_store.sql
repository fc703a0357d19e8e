-- The range of each input of the homes with enough rows.
-- uses: lstm_clean_energy
SELECT home_id, feature, count(*) AS n_rows, min(value) AS data_min, max(value) AS data_max
FROM lstm_clean_energy UNPIVOT (value FOR feature IN (energy, temperature, humidity))
GROUP BY ALL HAVING count(*) >= 124
