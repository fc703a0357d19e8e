-- The daily profile of the typed readings.
-- uses: daily_profile(daily_clean_readings=usable_readings)
SELECT * FROM daily_profile
