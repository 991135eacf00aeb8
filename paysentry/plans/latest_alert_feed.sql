-- The 50 most recently arrived alerts, newest first.
SELECT (row_number() OVER (ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC))::INTEGER AS arrival_rank,
  kafka_partition, kafka_offset, timestamp, user_id, amount, merchant, location,
  CAST(round(fraud_probability * 100, 2) AS VARCHAR) || '%' AS fraud_probability_text
FROM alerts ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC LIMIT 50
