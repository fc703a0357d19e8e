-- The deployed linear models applied to the on-time readings.
-- uses: score_linear_models(home_clean_energy=on_time_energy)
SELECT row_id, home_id, ts, actual, predicted FROM score_linear_models
