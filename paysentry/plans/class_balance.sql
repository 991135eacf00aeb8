-- Label counts and the fraud class weight.
WITH c AS (SELECT count(*)::BIGINT AS total_rows, count_if(is_fraudulent_claim = 0)::BIGINT AS legit_rows,
                  count_if(is_fraudulent_claim = 1)::BIGINT AS fraud_rows FROM features)
SELECT total_rows, legit_rows, fraud_rows,
  CASE WHEN fraud_rows > 0 THEN ((200 * legit_rows + fraud_rows) // (2 * fraud_rows)) / 100.0::DOUBLE ELSE 1.0::DOUBLE END AS fraud_weight
FROM c
