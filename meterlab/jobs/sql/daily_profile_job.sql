-- The daily profile of the homes on the daily list.
-- uses: daily_profile
SELECT * FROM daily_profile WHERE home_id IN (SELECT home_id FROM home_requests WHERE list_name = 'daily')
