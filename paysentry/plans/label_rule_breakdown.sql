-- Rule firings against the noisy label over the labelled features.
SELECT coalesce(user_tx_count_1h > 3 AND (CASE WHEN isfinite(amount) THEN amount END) > 1.5 * user_avg_amount_30d, false) AS velocity,
  coalesce((CASE WHEN isfinite(amount) THEN amount END) > 3000, false) AS high_value,
  is_fraudulent_claim, count(*)::BIGINT AS rows
FROM features GROUP BY ALL
