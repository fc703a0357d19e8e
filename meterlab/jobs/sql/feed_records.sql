-- Landed records in the shape of raw readings.
-- uses: feed_ingest_job
SELECT row_number() OVER (ORDER BY response_id, record_no) AS row_id, * FROM feed_ingest_job
