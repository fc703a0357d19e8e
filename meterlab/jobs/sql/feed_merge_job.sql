-- One row per home and time, from the most recently fetched record.
-- uses: parsed_records(raw_readings=feed_records)
SELECT home_id, ts, reading_strict AS reading, temperature_strict AS temperature, humidity_strict AS humidity, status,
  response_id, min(fetched_at) OVER (PARTITION BY home_id, ts) AS first_fetched_at, fetched_at AS last_fetched_at
FROM parsed_records WHERE ts_source = 'full' AND home_raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
