-- Payments reported as fraud and the alerted ones among them, per day of payment.
WITH p AS (
  SELECT DISTINCT tx_id, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
    tx_id IN (SELECT tx_id FROM alert_history WHERE tx_id IS NOT NULL) AS caught
  FROM payments WHERE tx_id IN (SELECT tx_id FROM chargebacks WHERE reason = 'fraud' AND tx_id IS NOT NULL)
)
SELECT CAST(ts AS DATE) AS day, count(*) AS fraud_payments, count(*) FILTER (caught) AS caught_payments,
  coalesce(sum(amount), 0) AS fraud_amount, coalesce(sum(amount) FILTER (caught), 0) AS caught_amount
FROM p GROUP BY 1
