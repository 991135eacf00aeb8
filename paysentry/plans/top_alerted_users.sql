-- The 20 users with the most distinct alerts.
WITH d AS (SELECT DISTINCT value, user_id, amount, fraud_probability FROM alerts
           WHERE user_id IS NOT NULL AND user_id <> 'None'),
u AS (SELECT user_id, count(*)::BIGINT AS alert_count,
             coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END), 0)::DOUBLE AS total_amount,
             max(fraud_probability) AS max_probability FROM d GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY alert_count DESC, user_id ASC))::INTEGER AS user_rank,
  user_id, alert_count, total_amount, max_probability
FROM u ORDER BY alert_count DESC, user_id ASC LIMIT 20
