-- Trapezoid area under the stand-in score's ROC curve; NULL if a class is absent.
WITH scored AS (
  SELECT is_fraudulent_claim AS y,
    (CASE WHEN isfinite(amount) THEN least(round(amount * 100)::BIGINT / 600000.0::DOUBLE, 1.0::DOUBLE) END) AS s
  FROM features),
c AS (SELECT s, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM scored WHERE s IS NOT NULL GROUP BY s),
cum AS (SELECT pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg / N::DOUBLE * (tp + tp - pos) / P::DOUBLE / 2.0) END::DOUBLE AS roc_auc FROM cum
