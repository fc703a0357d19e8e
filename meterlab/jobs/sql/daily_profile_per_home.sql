-- The daily profile of registers that were cleaned home by home.
-- uses: daily_profile(daily_clean_readings=home_clean_registers)
SELECT * FROM daily_profile
