-- The records of each feed's newest response.
-- uses: feed_ingest_job
WITH newest AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM feed_responses GROUP BY feed_url)
SELECT feed_url, record_no, home_raw, date_raw, time_raw, reading_raw, temperature_raw, humidity_raw, status
FROM feed_ingest_job JOIN newest USING (response_id)
