-- Each home's cleaned consumption spread over clock hours, with the weather at each hour's end.
-- uses: home_clean_energy
WITH intervals AS (
  SELECT *, coalesce(lag(ts) OVER (PARTITION BY home_id ORDER BY ts, row_id), ts) AS since FROM home_clean_energy
), hours AS (
  SELECT *, hour_start + INTERVAL 1 HOUR AS hour_end
  FROM (SELECT home_id, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_start
    FROM home_clean_energy GROUP BY home_id)
), shares AS (
  SELECT hours.home_id, hour_start, hour_end, ts, energy,
    epoch_us(least(ts, hour_end)) - epoch_us(greatest(since, hour_start)) AS inside,
    epoch_us(ts) - epoch_us(since) AS length
  FROM hours JOIN intervals ON hours.home_id = intervals.home_id AND ts >= hour_start AND since < hour_end
), sums AS (
  SELECT home_id, hour_start, hour_end, count(*) FILTER (ts < hour_end) AS n_readings,
    sum(energy * if(length = 0, 1, inside / length)) AS energy
  FROM shares GROUP BY ALL
), weather AS (
  SELECT home_id, ts, arg_max(temperature, row_id) AS temperature, arg_max(humidity, row_id) AS humidity
  FROM home_clean_energy GROUP BY ALL
)
SELECT sums.home_id, hour_start, n_readings, energy, temperature, humidity
FROM sums ASOF JOIN weather ON sums.home_id = weather.home_id AND hour_end > ts
