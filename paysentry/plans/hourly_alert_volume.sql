-- Alert volume per UTC hour of arrival.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', broker_time))) AS hour_start,
  count(*)::BIGINT AS messages, count(DISTINCT value)::BIGINT AS distinct_alerts,
  count(DISTINCT CASE WHEN user_id <> 'None' THEN user_id END)::BIGINT AS users,
  coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END), 0)::DOUBLE AS total_amount
FROM alerts GROUP BY 1
