"""Fixed schemas of the payment system's records."""

from __future__ import annotations

from pyspark.sql import types as T

#: The five fields of one transaction as the producer sends it; all nullable.
TRANSACTION_FIELDS = ["timestamp", "user_id", "amount", "merchant", "location"]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("location", T.StringType()),
])

#: A published alert: the transaction's fields, the model's fraud-class
#: probability and the predicted class.
ALERT_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])
ALERT_FIELDS = [f.name for f in ALERT_SCHEMA.fields]

#: A raw topic message: broker coordinates and the undecoded payload.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("broker_time", T.TimestampType(), False),
    T.StructField("value", T.BinaryType()),
])

#: One archived transaction: an arrival id, the five fields and arrival time.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("tx_id", T.LongType(), False)]
    + TRANSACTION_SCHEMA.fields
    + [T.StructField("received_at", T.TimestampType(), False)]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]
