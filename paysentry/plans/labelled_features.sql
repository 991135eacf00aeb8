-- Labelled feature table: one row per distinct tx_id of payments with the
-- strictly parsed event time, the user's trailing 1-hour count and 30-day
-- average amount (cents, rounded half away from zero) and the rule label.
WITH tx AS (
  SELECT DISTINCT * FROM payments
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END AS cents,
    CASE WHEN isfinite(amount) THEN amount END AS fa
  FROM tx
), timed AS (
  SELECT *, epoch(ts)::BIGINT AS sec FROM parsed
), framed AS (
  SELECT *,
    count(cents) OVER h AS n1,
    count(cents) OVER m AS n30,
    sum(cents) OVER m AS s30
  FROM timed
  WINDOW h AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW),
         m AS (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
), featured AS (
  SELECT *,
    n1::BIGINT AS user_tx_count_1h,
    CASE WHEN n30 > 0
         THEN (sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)))::BIGINT / 100.0::DOUBLE END AS user_avg_amount_30d
  FROM framed
)
SELECT tx_id, timestamp, user_id, amount, merchant, location, received_at,
  timezone('UTC', ts) AS tx_timestamp, user_tx_count_1h, user_avg_amount_30d,
  (CASE WHEN user_tx_count_1h > 3 AND fa > 1.5 * user_avg_amount_30d
             AND ('0x' || substr(md5('42:velocity:' || tx_id), 1, 8))::BIGINT / 4294967296.0 > 0.15 THEN 1
        WHEN fa > 3000
             AND ('0x' || substr(md5('42:outlier:' || tx_id), 1, 8))::BIGINT / 4294967296.0 > 0.4 THEN 1
        ELSE 0 END)::INTEGER AS is_fraudulent_claim
FROM featured
