-- Transactions whose stand-in score exceeds 0.5, as alert payloads.
WITH tx AS (SELECT DISTINCT tx_id, timestamp, user_id, amount, merchant, location FROM payments),
s AS (SELECT *, (CASE WHEN isfinite(amount) THEN least(round(amount * 100)::BIGINT / 600000.0::DOUBLE, 1.0::DOUBLE) END) AS fraud_probability FROM tx)
SELECT tx_id, timestamp, user_id, amount, merchant, location, fraud_probability, 1::INTEGER AS is_fraud
FROM s WHERE fraud_probability > 0.5
