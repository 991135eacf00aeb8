-- The ten feature rows with the smallest tx_id.
SELECT tx_id, timestamp, user_id, amount, user_tx_count_1h, user_avg_amount_30d, is_fraudulent_claim
FROM features ORDER BY tx_id LIMIT 10
