-- The feeds whose newest response fails validation, with the server's message.
-- uses: feed_validation
WITH newest AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM feed_responses GROUP BY feed_url)
SELECT feed_url, http_status, verdict, if(http_status IS NULL, NULL, nullif(body, '')) AS message
FROM feed_responses JOIN newest USING (response_id) JOIN feed_validation USING (response_id, feed_url)
WHERE verdict != 'ok'
