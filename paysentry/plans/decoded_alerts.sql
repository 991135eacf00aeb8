-- Permissive decoding of the alert topic with the seven-field alert schema;
-- the literal text 'None' stays text. The raw payload is kept as value.
WITH raw AS (
  SELECT kafka_partition, kafka_offset, broker_time, value,
         regexp_replace(decode(value), ':\s*NaN\s*([,}])', ': "NaN"\1', 'g') AS v
  FROM alert_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM raw
)
SELECT kafka_partition, kafka_offset, broker_time, value,
  CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp')
       WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.timestamp') AS VARCHAR) END AS timestamp,
  CASE WHEN json_type(o, '$.user_id') = 'VARCHAR' THEN json_extract_string(o, '$.user_id')
       WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.user_id') AS VARCHAR) END AS user_id,
  CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.amount') AS DOUBLE)
       WHEN json_type(o, '$.amount') = 'VARCHAR' AND json_extract_string(o, '$.amount') = 'NaN' THEN 'NaN'::DOUBLE END AS amount,
  CASE WHEN json_type(o, '$.merchant') = 'VARCHAR' THEN json_extract_string(o, '$.merchant')
       WHEN json_type(o, '$.merchant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.merchant') AS VARCHAR) END AS merchant,
  CASE WHEN json_type(o, '$.location') = 'VARCHAR' THEN json_extract_string(o, '$.location')
       WHEN json_type(o, '$.location') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.location') AS VARCHAR) END AS location,
  CASE WHEN json_type(o, '$.fraud_probability') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.fraud_probability') AS DOUBLE)
       WHEN json_type(o, '$.fraud_probability') = 'VARCHAR' AND json_extract_string(o, '$.fraud_probability') = 'NaN' THEN 'NaN'::DOUBLE END AS fraud_probability,
  CASE WHEN json_type(o, '$.is_fraud') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.is_fraud') AS INTEGER) END AS is_fraud
FROM obj
