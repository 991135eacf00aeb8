"""Archiving the transaction topic, from a stream or from a batch dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysentry.sources.messages import decode_identified_transactions, decode_transactions
from paysentry.sources.schemas import TRANSACTION_FIELDS
from paysentry.sources.tables import path_exists

#: Columns of the message archive, in order.
MESSAGE_ARCHIVE_COLUMNS = ["kafka_partition", "kafka_offset", *TRANSACTION_FIELDS]

#: The setting that names the store of streaming state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: Order in which messages of a topic arrive.
ARRIVAL = ["broker_time", "kafka_partition", "kafka_offset"]


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Topic messages decoded into the archive layout, malformed ones kept as
    all-NULL rows."""
    return decode_transactions(messages, keep=["kafka_partition", "kafka_offset"])


def start_writer(df: DataFrame, checkpoint: str, trigger: dict | None = None, query_name: str | None = None):
    """A stream writer with a checkpoint and the given trigger
    (``{"availableNow": True}`` by default)."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_stateful(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose functions keep their own state, which needs the RocksDB store.
    A query keeps the settings that it starts with, so the session's are put back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def archive_transaction_stream(messages: DataFrame, archive_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Decode every message of a transaction stream and merge it into the message
    archive.

    Each micro-batch is merged by its keys like a backfill, so both can write to one
    archive, and a batch that is run again after a failure adds only what is missing.
    """
    return (start_writer(decoded_messages(messages), checkpoint, trigger)
            .foreachBatch(lambda batch, _: merge_messages(batch, archive_path)).start())


def merge_messages(decoded: DataFrame, archive_path: str) -> None:
    """Append the rows of ``decoded`` whose (partition, offset) the archive lacks.

    Only archived offsets within the range of the new ones are read and joined;
    files are never rewritten.
    """
    spark = decoded.sparkSession
    new = decoded.select(*MESSAGE_ARCHIVE_COLUMNS)
    if path_exists(spark, archive_path):
        first, last = new.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        if first is None:
            return
        present = (spark.read.schema(new.schema).parquet(archive_path)
                   .where(F.col("kafka_offset").between(first, last)).select("kafka_partition", "kafka_offset"))
        new = new.join(present, on=["kafka_partition", "kafka_offset"], how="left_anti")
    new.select(*MESSAGE_ARCHIVE_COLUMNS).write.mode("append").partitionBy("kafka_partition").parquet(archive_path)


def read_message_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The message archive in its column order."""
    return spark.read.parquet(archive_path).select(*MESSAGE_ARCHIVE_COLUMNS)


def backfill_archive(spark: SparkSession, dump: DataFrame, archive_path: str) -> DataFrame:
    """Merge a batch dump of the topic into the message archive keyed by
    (partition, offset). Rerunning it, or running it over messages the stream job has
    already archived, changes nothing. Returns the archive after the merge."""
    merge_messages(decoded_messages(dump), archive_path)
    return read_message_archive(spark, archive_path)


def archive_payment_stream(messages: DataFrame, archive_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Archive a stream of transactions that carry their producer's ``message_id``, so
    that every payment lands once however often its producer sent it."""
    return (start_writer(decode_identified_transactions(messages, ARRIVAL), checkpoint, trigger)
            .foreachBatch(lambda batch, _: merge_payments(batch, archive_path)).start())


def merge_payments(decoded: DataFrame, archive_path: str) -> None:
    """Append the first message of each ``message_id`` that the archive lacks, and every
    message without an id whose (partition, offset) it lacks.

    Running a batch again adds nothing. Only archived rows within the batch's range
    of ids, or of offsets, are read.
    """
    spark = decoded.sparkSession
    others = [c for c in decoded.columns if c not in (*ARRIVAL, "message_id")]
    first = F.min(F.struct(*ARRIVAL, *others)).alias("first")
    named = decoded.where("message_id IS NOT NULL").groupBy("message_id").agg(first).select("message_id", "first.*")
    nameless = decoded.where("message_id IS NULL").select(*named.columns)
    if path_exists(spark, archive_path):
        archived = spark.read.schema(named.schema).parquet(archive_path)
        ids = decoded.agg(F.min("message_id"), F.max("message_id")).first()
        offsets = decoded.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        named = named.join(archived.where(F.col("message_id").between(*ids)), "message_id", "left_anti")
        nameless = nameless.join(archived.where(F.col("message_id").isNull() & F.col("kafka_offset").between(*offsets)),
                                 ["kafka_partition", "kafka_offset"], "left_anti")
    named.unionByName(nameless).write.mode("append").parquet(archive_path)
