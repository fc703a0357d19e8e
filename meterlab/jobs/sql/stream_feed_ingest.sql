-- Each feed's health.
-- uses: feed_validation
SELECT feed_url, count(*) AS n_responses, count(*) FILTER (verdict != 'ok') AS n_rejected,
  coalesce(sum(n_records), 0)::BIGINT AS n_records,
  last(verdict ORDER BY fetched_at, response_id) AS last_verdict,
  max(fetched_at) FILTER (verdict = 'ok') AS last_ok_at,
  last(n_records ORDER BY fetched_at, response_id) FILTER (verdict = 'ok') AS last_ok_records
FROM feed_responses JOIN feed_validation USING (response_id, feed_url) GROUP BY feed_url
