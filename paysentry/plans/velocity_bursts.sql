-- Runs of a user's payments at most 300 seconds apart, cut after amounts above
-- 3000; those of four or more rows that end in such an amount.
WITH p AS (
  SELECT DISTINCT tx_id, user_id, amount,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM payments
), rows_in_order AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(amount) OVER w AS prev_amount
  FROM p WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, tx_id)
), runs AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 300 OR prev_amount > 3000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts, tx_id) AS run
  FROM rows_in_order
)
SELECT arg_max(tx_id, (ts, tx_id)) AS last_tx_id, user_id, timezone('UTC', min(ts)) AS burst_start,
  timezone('UTC', max(ts)) AS burst_end, count(*) AS payments, arg_max(amount, (ts, tx_id)) AS last_amount,
  sum(amount) AS total_amount
FROM runs GROUP BY user_id, run
HAVING count(*) >= 4 AND arg_max(amount, (ts, tx_id)) > 3000
