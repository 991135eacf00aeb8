-- The alert topic decoded with the fixed seven-field schema.
SELECT kafka_partition, kafka_offset, broker_time, timestamp, user_id, amount, merchant, location,
  fraud_probability, is_fraud
FROM alerts
