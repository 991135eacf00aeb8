-- Trapezoid area under the stand-in score's PR curve from the anchor, four decimals.
WITH scored AS (
  SELECT is_fraudulent_claim AS y,
    (CASE WHEN isfinite(amount) THEN least(round(amount * 100)::BIGINT / 600000.0::DOUBLE, 1.0::DOUBLE) END) AS s
  FROM features),
c AS (SELECT s, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM scored WHERE s IS NOT NULL GROUP BY s),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
               sum(pos) OVER () AS P FROM c),
sl AS (
  SELECT CASE WHEN P > 0 THEN pos / P::DOUBLE * (tp / (tp + fp)::DOUBLE
           + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp - pos + fp - neg)::DOUBLE END) / 2.0 ELSE 0 END AS a
  FROM cum)
SELECT round(coalesce(sum(a), 0), 4)::DOUBLE AS pr_auc FROM sl
