"""Readers and writers for the archive, topic dumps and derived tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.sources.schemas import MESSAGE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of an archive or feature table (Parquet). Filters and column
    selections applied later are pushed into the scan by the optimizer."""
    return spark.read.parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A batch dump of a topic: partition, offset, broker time and payload."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        starting_offsets: str = "earliest",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a transaction or alert topic as a stream.

    ``fmt="kafka"`` reads a Kafka topic (``source`` is the topic; pass
    ``kafka.bootstrap.servers`` in ``options``) and keeps partition, offset and
    broker append time under this library's column names. Any file format
    (``parquet`` by default) reads files of the message layout dropped into the
    ``source`` folder, one micro-batch per new file set, which is how the jobs
    are exercised without a broker.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", source)
                  .option("startingOffsets", starting_offsets))
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("long").alias("kafka_offset"),
            F.col("timestamp").cast(T.TimestampType()).alias("broker_time"),
            F.col("value"))
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(source)


def read_new_messages(spark: SparkSession, source: str, positions: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a folder of message files from its latest offsets: messages that lie
    there at the first call never come, all later ones do.

    The last offset of each partition is written to ``positions`` at that call. Later
    calls, after a stop, go on from the same offsets, so that the checkpoint of the query
    alone decides what is new.
    """
    try:
        last = read_replaced(spark, positions)
    except FileNotFoundError:
        there = (spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(source) if path_exists(spark, source)
                 else spark.createDataFrame([], MESSAGE_SCHEMA))
        replace_table(there.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last_offset")).coalesce(1), positions)
        last = read_replaced(spark, positions)
    stream = read_message_stream(spark, source, fmt, options=options)
    # One row for each partition of the topic.
    return stream.join(F.broadcast(last), "kafka_partition", "left").where(
        "last_offset IS NULL OR kafka_offset > last_offset").select(*MESSAGE_SCHEMA.names)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a new Parquet table; by default an existing path is an error, so
    no data is ever replaced by accident."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (any Hadoop-supported URI)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [e.getPath().getName() for e in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the new version of the table at ``path``.

    Each version is a folder of its own below ``path``, and readers take the latest
    complete one (``read_replaced``), so they see the old table until the new one is
    fully written. Old versions stay until their owner removes them.
    """
    write_table(df, f"{path.rstrip('/')}/version-{time.time_ns():020d}", partition_by)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table that ``replace_table`` wrote."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    versions = sorted((e.getPath().toString() for e in entries if e.getPath().getName().startswith("version-")), reverse=True)
    complete = next((v for v in versions if path_exists(spark, f"{v}/_SUCCESS")), None)
    if complete is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(complete)


def write_batch_output(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's output folder exactly once.

    A folder whose write committed (it holds ``_SUCCESS``) is left as it is: a
    replayed batch has the same content. A folder without the marker is what
    an interrupted attempt of this same batch left behind, and is rewritten.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        return
    df.write.mode("overwrite").format(fmt).save(path)


def read_batch_outputs(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_batch_output`` wrote to the folders ``batch_id=<n>`` below ``path``,
    with ``batch_id``. A batch that is still being written, or failed, is not read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    batches = [e.getPath().toString() for e in entries if e.getPath().getName().startswith("batch_id=")]
    complete = [b for b in batches if path_exists(spark, f"{b}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete batch at {path}")
    return spark.read.option("basePath", path).parquet(*complete)


def read_latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Of the rows with the same ``keys`` in complete batches below ``path``, that of the
    latest batch."""
    rows = read_batch_outputs(spark, path)
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")
