-- Per user, the hourly count and 30-day average as of the last parsed time.
WITH tx AS (SELECT DISTINCT tx_id, user_id, timestamp, amount FROM payments),
p AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END AS cents
  FROM tx),
t AS (SELECT *, epoch(ts)::BIGINT AS sec FROM p WHERE ts IS NOT NULL),
a AS (SELECT max(ts) AS as_of, epoch(max(ts))::BIGINT AS as_sec FROM t),
g AS (
  SELECT user_id, any_value(a.as_of) AS as_of,
    count(CASE WHEN sec >= as_sec - 3600 THEN cents END) AS n1,
    count(CASE WHEN sec >= as_sec - 2592000 THEN cents END) AS n30,
    sum(CASE WHEN sec >= as_sec - 2592000 THEN cents END) AS s30,
    max(ts) AS last_tx_time
  FROM t, a GROUP BY user_id)
SELECT user_id, timezone('UTC', as_of) AS as_of, n1::BIGINT AS tx_count_1h,
  CASE WHEN n30 > 0 THEN (sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)))::BIGINT / 100.0::DOUBLE END AS avg_amount_30d,
  timezone('UTC', last_tx_time) AS last_tx_time
FROM g
