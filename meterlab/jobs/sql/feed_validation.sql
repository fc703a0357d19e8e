-- A verdict for every response.
SELECT response_id, feed_url,
  CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
       WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
       WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
       ELSE 'ok' END AS verdict,
  json_array_length(if(verdict = 'ok', body, NULL), '$.data')::BIGINT AS n_records
FROM feed_responses
