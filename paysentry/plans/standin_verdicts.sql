-- Every transaction marked ALERT or CLEAN with the stand-in risk percentage.
WITH tx AS (SELECT DISTINCT tx_id, user_id, amount FROM payments),
c AS (SELECT *, CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END AS c FROM tx)
SELECT tx_id, user_id, amount,
  CASE WHEN c IS NOT NULL AND least(c / 600000.0::DOUBLE, 1.0::DOUBLE) > 0.5 THEN 'ALERT' ELSE 'CLEAN' END AS verdict,
  CASE WHEN c IS NOT NULL THEN least((sign(c) * ((2 * abs(c) + 60) // 120)) / 100.0::DOUBLE, 100.0::DOUBLE) END AS risk_pct
FROM c
