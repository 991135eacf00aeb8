-- Label rates and distinct users per merchant.
SELECT merchant, count(*)::BIGINT AS transactions, sum(is_fraudulent_claim)::BIGINT AS fraud_labels,
  sum(is_fraudulent_claim) / count(*)::DOUBLE AS fraud_rate, count(DISTINCT user_id)::BIGINT AS users
FROM features GROUP BY merchant
