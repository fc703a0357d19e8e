-- The daily profile of each feed's newest accepted response.
-- uses: daily_profile(raw_readings=snapshot_records)
SELECT * FROM daily_profile
