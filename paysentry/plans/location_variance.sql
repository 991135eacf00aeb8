-- Distinct locations in the trailing 30 days and whether the location changed
-- since the user's previous timed transaction.
WITH tx AS (SELECT DISTINCT tx_id, user_id, timestamp, location FROM payments),
p AS (
  SELECT *, epoch(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS sec
  FROM tx),
c AS (
  SELECT tx_id, user_id, sec, location,
    count(DISTINCT location) OVER (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)::BIGINT AS location_count_30d
  FROM p),
prev AS (
  SELECT tx_id, row_number() OVER w AS rn, lag(location) OVER w AS prev_location
  FROM p WHERE sec IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY sec, tx_id))
SELECT c.tx_id, c.user_id, c.location_count_30d,
  CASE WHEN c.sec IS NULL THEN NULL
       WHEN prev.rn = 1 THEN false
       ELSE c.location IS DISTINCT FROM prev.prev_location END AS location_changed
FROM c LEFT JOIN prev ON c.tx_id = prev.tx_id
