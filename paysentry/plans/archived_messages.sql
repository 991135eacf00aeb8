-- The transaction topic decoded with the fixed five-field schema, one row per message.
SELECT kafka_partition, kafka_offset, timestamp, user_id, amount, merchant, location FROM decoded
