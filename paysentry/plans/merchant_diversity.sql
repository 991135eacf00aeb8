-- Distinct merchants in each transaction's trailing 30-day frame.
WITH tx AS (SELECT DISTINCT tx_id, user_id, timestamp, merchant FROM payments),
p AS (
  SELECT *, epoch(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS sec
  FROM tx)
SELECT tx_id, user_id,
  count(DISTINCT merchant) OVER (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)::BIGINT AS merchant_count_30d
FROM p
