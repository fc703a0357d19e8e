-- Usable readings per home.
-- uses: usable_readings
SELECT home_id, count(*) AS n_rows FROM usable_readings GROUP BY home_id
