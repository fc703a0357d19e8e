-- Every home's valid days, in 10-day bins for the homes with more than 400.
-- uses: daily_clean_readings
WITH days AS (
  SELECT home_id, ts::DATE AS day, max(reading) - min(reading) AS daily_consumption,
    avg(temperature) AS temperature, avg(humidity) AS humidity
  FROM daily_clean_readings
  WHERE month(ts) <= 10
  GROUP BY ALL HAVING daily_consumption > 0
), bins AS (
  SELECT home_id, unnest(generate_series(min(day), max(day), INTERVAL 10 DAY))::DATE AS first_day
  FROM days GROUP BY home_id HAVING count(*) > 400
)
SELECT home_id, day, 1 AS span_days, daily_consumption, temperature, humidity FROM days ANTI JOIN bins USING (home_id)
UNION ALL
SELECT bins.home_id, first_day, 10, avg(daily_consumption), avg(temperature), avg(humidity)
FROM bins LEFT JOIN days ON days.home_id = bins.home_id AND day BETWEEN first_day AND first_day + 9
GROUP BY ALL
