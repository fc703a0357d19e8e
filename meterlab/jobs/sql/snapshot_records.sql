-- The records of each feed's newest accepted response.
-- uses: feed_records feed_validation
SELECT * FROM feed_records
WHERE response_id IN (
  SELECT arg_max(response_id, (fetched_at, response_id))
  FROM feed_responses JOIN feed_validation USING (response_id, feed_url) WHERE verdict = 'ok' GROUP BY feed_url
)
