-- Precision and recall at each distinct stand-in score, plus the anchor.
WITH scored AS (
  SELECT is_fraudulent_claim AS y,
    (CASE WHEN isfinite(amount) THEN least(round(amount * 100)::BIGINT / 600000.0::DOUBLE, 1.0::DOUBLE) END) AS s
  FROM features),
c AS (SELECT s, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM scored WHERE s IS NOT NULL GROUP BY s),
cum AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
               sum(pos) OVER () AS P FROM c)
SELECT s AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp)::DOUBLE AS precision,
  CASE WHEN P > 0 THEN tp / P::DOUBLE ELSE 0 END AS recall FROM cum
UNION ALL SELECT NULL::DOUBLE, 0::BIGINT, 0::BIGINT, 1.0::DOUBLE, 0.0::DOUBLE
