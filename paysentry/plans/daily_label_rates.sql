-- Label rates per UTC event day (NULL day for unparsed times).
SELECT CAST(tx_timestamp AS DATE) AS day, count(*)::BIGINT AS transactions,
  sum(is_fraudulent_claim)::BIGINT AS fraud_labels,
  sum(is_fraudulent_claim) / count(*)::DOUBLE AS fraud_rate,
  CASE WHEN count(CASE WHEN isfinite(amount) THEN 1 END) > 0
       THEN sum(CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END) / 100.0::DOUBLE END AS total_amount
FROM features GROUP BY 1
