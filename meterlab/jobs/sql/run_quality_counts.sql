-- Rows and homes at each stage of the four jobs.
-- uses: parsed_records daily_profile_job training_eligibility
WITH records AS (
  SELECT *, home_id IN (SELECT home_id FROM home_requests WHERE list_name = 'daily') AS daily,
    home_raw IN (SELECT home_id FROM home_requests WHERE list_name = 'forest') AS forest
  FROM parsed_records
), fetched(job, rows_fetched, rows_selected, failed_timestamps) AS (
  SELECT 'daily', count(*), count(*) FILTER (daily), count(*) FILTER (ts_source = 'fallback') FROM records
  UNION ALL SELECT 'linear', count(*), count(*), count(*) FILTER (ts_source = 'fallback') FROM records
  UNION ALL
  SELECT 'forest', count(*), count(*) FILTER (forest), count(*) FILTER (forest AND ts_source = 'fallback') FROM records
  UNION ALL SELECT 'lstm', count(*), count(*), count(*) FILTER (ts_source != 'full') FROM records
), cleaned(job, n_rows, n_homes, n_done) AS (
  SELECT 'daily', count(*), count(DISTINCT home_id), (SELECT count(DISTINCT home_id) FROM daily_profile_job)
  FROM records
  UNION ALL SELECT model, sum(n_rows)::BIGINT, count(*), count(*) FILTER (eligible)
  FROM training_eligibility GROUP BY model
)
SELECT fetched.*, coalesce(n_rows, 0) AS rows_cleaned, coalesce(n_homes, 0) AS homes_cleaned,
  coalesce(n_done, 0) AS homes_done
FROM fetched LEFT JOIN cleaned USING (job)
