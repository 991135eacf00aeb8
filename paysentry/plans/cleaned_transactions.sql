-- Every archive row with the first reason it fails validation, or NULL.
SELECT tx_id, timestamp, user_id, amount, merchant, location, received_at,
  CASE WHEN user_id IS NULL OR trim(user_id, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'missing_user'
       WHEN NOT coalesce(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_time'
       WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
       WHEN row_number() OVER (PARTITION BY tx_id ORDER BY received_at) > 1 THEN 'repeated_tx_id'
  END AS reject_reason
FROM payments
