-- Requested homes without a result, and why.
-- uses: daily_profile_job forest_clean_energy
WITH requests AS (
  SELECT DISTINCT list_name, home_id FROM home_requests WHERE list_name IN ('daily', 'forest') AND home_id IS NOT NULL
), sizes(list_name, home_id, n) AS (
  SELECT 'daily', coalesce(home_raw, 'Unknown'), count(*) FROM raw_readings GROUP BY ALL
  UNION ALL SELECT 'forest', home_raw, count(*) FROM raw_readings GROUP BY ALL
), served(list_name, home_id) AS (
  SELECT 'daily', home_id FROM daily_profile_job
  UNION ALL SELECT 'forest', home_id FROM forest_clean_energy GROUP BY home_id HAVING count(*) >= 74
)
SELECT list_name, home_id,
  CASE WHEN n IS NULL THEN 'no_readings' WHEN list_name = 'daily' THEN 'no_valid_days' ELSE 'too_few_rows' END
    AS reason,
  coalesce(n, 0) AS n_records
FROM requests LEFT JOIN sizes USING (list_name, home_id) ANTI JOIN served USING (list_name, home_id)
