-- Each decoded alert graded HIGH (> 0.9), MEDIUM (> 0.5) or LOW.
SELECT kafka_partition, kafka_offset, user_id, fraud_probability,
  CASE WHEN fraud_probability > 0.9 AND NOT isnan(fraud_probability) THEN 'HIGH'
       WHEN fraud_probability > 0.5 AND NOT isnan(fraud_probability) THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM alerts
