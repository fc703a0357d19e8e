-- Cleaned consumption and mean temperature per home and day.
-- uses: home_clean_energy
SELECT home_id, ts::DATE AS day, sum(energy) AS kwh, avg(temperature) AS temperature FROM home_clean_energy GROUP BY ALL
