-- One row per sample and feature.
-- uses: home_feature_table
SELECT row_id, home_id, feature, value
FROM home_feature_table UNPIVOT (value FOR feature IN (
  lag_1, lag_2, lag_3, lag_24, rolling_mean_3, rolling_mean_7, rolling_std_3, rolling_std_7,
  humidity, temperature, humidity_temp, is_weekday, hour, day_of_week, month
))
