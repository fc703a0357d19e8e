-- Every feature of the cleaned rows that have 24 earlier ones, with their split and fold.
-- uses: home_clean_energy
WITH features AS (
  SELECT row_id, home_id, ts, energy, lag(energy, 1) OVER home AS lag_1, lag(energy, 2) OVER home AS lag_2,
    lag(energy, 3) OVER home AS lag_3, lag(energy, 24) OVER home AS lag_24,
    avg(energy) OVER (home ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(energy) OVER (home ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    stddev_samp(energy) OVER (home ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3,
    stddev_samp(energy) OVER (home ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
    humidity, temperature, humidity * temperature AS humidity_temp, (isodow(ts) <= 5)::INT AS is_weekday,
    hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
    energy - lag_1 AS diff_1, energy - lag(energy, 7) OVER home AS diff_7,
    lag_1 - lag_2 AS past_diff_1, lag_1 - lag(energy, 8) OVER home AS past_diff_7
  FROM home_clean_energy
  WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
  QUALIFY row_number() OVER home > 24
), splits AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY home_id) < 50 THEN 'small'
                 WHEN row_number() OVER home <= count(*) OVER (PARTITION BY home_id) * 4 // 5 THEN 'train'
                 ELSE 'test' END AS split
  FROM features
  WINDOW home AS (PARTITION BY home_id ORDER BY ts, row_id)
)
SELECT *, if(split = 'train', ntile(3) OVER (PARTITION BY home_id, split ORDER BY ts, row_id), NULL)::INT AS fold
FROM splits
