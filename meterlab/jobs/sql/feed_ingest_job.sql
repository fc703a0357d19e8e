-- The records of the accepted responses, as text.
-- uses: feed_validation
WITH elements AS (
  SELECT response_id, feed_url, fetched_at, unnest(range(n_records))::INT AS record_no,
    unnest(json_extract(if(verdict = 'ok', body, NULL), '$.data[*]')) AS record
  FROM feed_responses JOIN feed_validation USING (response_id, feed_url)
)
SELECT response_id, record_no, feed_url, fetched_at, record ->> '$."Home Number"' AS home_raw,
  record ->> '$.Date' AS date_raw, record ->> '$.Time' AS time_raw, record ->> '$.Reading' AS reading_raw,
  record ->> '$.Temperature' AS temperature_raw, record ->> '$.Humidity' AS humidity_raw,
  record ->> '$.Status' AS status
FROM elements
