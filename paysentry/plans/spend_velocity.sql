-- Finite spend in the trailing hour and seconds since the previous timed
-- transaction of the same user.
WITH tx AS (SELECT DISTINCT tx_id, user_id, timestamp, amount FROM payments),
p AS (
  SELECT *, epoch(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS sec,
    CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END AS cents
  FROM tx),
s AS (
  SELECT tx_id, user_id, sec,
    count(cents) OVER h AS n, sum(cents) OVER h AS s
  FROM p WINDOW h AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)),
prev AS (
  SELECT tx_id, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec, tx_id) AS gap
  FROM p WHERE sec IS NOT NULL)
SELECT s.tx_id, s.user_id, CASE WHEN n > 0 THEN s / 100.0::DOUBLE END AS amount_sum_1h,
  prev.gap::BIGINT AS seconds_since_last
FROM s LEFT JOIN prev ON s.tx_id = prev.tx_id
