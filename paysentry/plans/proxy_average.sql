-- 0.95 times each message's amount in exact cents, rounded half to even on
-- the magnitude with the sign restored.
WITH c AS (SELECT kafka_partition, kafka_offset, amount,
                  CASE WHEN isfinite(amount) THEN round(amount * 100)::BIGINT END AS c FROM decoded),
q AS (SELECT *, abs(c) * 95 AS m FROM c)
SELECT kafka_partition, kafka_offset, amount,
  sign(c) * (m // 100 + CASE WHEN m % 100 > 50 OR (m % 100 = 50 AND (m // 100) % 2 = 1) THEN 1 ELSE 0 END) / 100.0::DOUBLE
    AS proxy_avg_amount_30d
FROM q
