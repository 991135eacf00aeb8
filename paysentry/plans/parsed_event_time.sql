-- Strict event-time parse of each distinct transaction and its epoch second.
WITH tx AS (SELECT DISTINCT tx_id, timestamp FROM payments),
p AS (
  SELECT tx_id, timestamp,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM tx)
SELECT tx_id, timestamp, timezone('UTC', ts) AS tx_timestamp, epoch(ts)::BIGINT AS event_second FROM p
