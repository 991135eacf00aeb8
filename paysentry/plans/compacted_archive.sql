-- One row per tx_id with the UTC date of its strictly parsed event time.
SELECT DISTINCT tx_id, timestamp, user_id, amount, merchant, location, received_at,
  CAST(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date
FROM payments
