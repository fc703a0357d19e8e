-- Each home's next 24 readings, with every prediction fed back in.
-- uses: home_clean_energy
WITH RECURSIVE starts AS (
  SELECT home_id, list(energy ORDER BY ts, row_id)[-24:] AS energies, max(ts) AS last_ts,
    (epoch_us(max(ts)) - epoch_us(list(ts ORDER BY ts)[-24])) // 23000000 AS seconds,
    last(temperature ORDER BY ts, row_id) AS temperature, last(humidity ORDER BY ts, row_id) AS humidity
  FROM home_clean_energy GROUP BY home_id HAVING count(*) >= 24
), steps AS (
  SELECT home_id, 0 AS step, last_ts AS ts, energies AS past FROM starts
  UNION ALL
  SELECT home_id, step + 1, next_ts, list_append(past, intercept + coalesce(
    list_sum([coefficients[i] * coalesce(inputs[features[i]], 0) FOR i IN range(1, len(features) + 1)]), 0))
  FROM (
    SELECT *, ts + to_seconds(seconds) AS next_ts, MAP {
      'lag_1': past[-1], 'lag_2': past[-2], 'lag_3': past[-3], 'lag_24': past[-24],
      'rolling_mean_3': list_avg(past[-3:]), 'rolling_mean_7': list_avg(past[-7:]),
      'rolling_std_3': list_stddev_samp(past[-3:]), 'rolling_std_7': list_stddev_samp(past[-7:]),
      'humidity': humidity, 'temperature': temperature, 'humidity_temp': humidity * temperature,
      'is_weekday': (isodow(next_ts) <= 5)::INT, 'hour': hour(next_ts), 'day_of_week': isodow(next_ts) - 1,
      'month': month(next_ts)} AS inputs
    FROM steps JOIN starts USING (home_id) JOIN deployed_linear USING (home_id) WHERE step < 24
  )
)
SELECT home_id, step, ts, past[-1] AS predicted, list_sum(past[25:]) AS cum_predicted FROM steps WHERE step > 0
