-- Per-class precision, recall, F1 and support with macro and weighted
-- averages and accuracy, for the stand-in score against the rule labels.
WITH scored AS (
  SELECT is_fraudulent_claim AS y,
    coalesce(((CASE WHEN isfinite(amount) THEN least(round(amount * 100)::BIGINT / 600000.0::DOUBLE, 1.0::DOUBLE) END) > 0.5)::INTEGER, 0) AS p
  FROM features),
cm AS (SELECT count_if(y = 1 AND p = 1) AS tp, count_if(y = 0 AND p = 1) AS fp,
              count_if(y = 1 AND p <> 1) AS fn, count_if(y = 0 AND p <> 1) AS tn FROM scored),
m AS (
  SELECT *, tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS n,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn)::DOUBLE ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp)::DOUBLE ELSE 0 END AS r0
  FROM cm),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN n > 0 THEN (tp + tn) / n::DOUBLE ELSE 0 END AS acc
  FROM m)
SELECT '0' AS entry, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support, acc::DOUBLE AS accuracy FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT, acc FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT, acc FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n::BIGINT, acc FROM f
