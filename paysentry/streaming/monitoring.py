"""Alert monitoring on the alert stream: running totals, latest-alert KPIs
and sliding-window totals on the transaction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentry.operators import alerts as A
from paysentry.operators.reports import sliding_window_totals
from paysentry.sources.messages import decode_alerts, decode_transactions
from paysentry.sources.schemas import TRANSACTION_FIELDS
from paysentry.sources.tables import write_batch_output
from paysentry.streaming.archive import ARRIVAL, decoded_messages, start_writer
from paysentry.functions import strict_event_time

KPI_COLUMNS = ["alert_count", "total_amount", "max_probability_pct", "total_amount_text", "max_probability_text"]


def decoded_alert_stream(messages: DataFrame) -> DataFrame:
    """Alert messages decoded with the seven-field schema, broker coordinates
    kept."""
    return decode_alerts(messages, keep=["kafka_partition", "kafka_offset", "broker_time"])


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def latest_batch(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows written by the newest batch of a per-batch output folder; None if
    there is none."""
    try:
        table = spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    newest = table.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return table.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def alert_running_totals(alerts: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Totals over every alert since the start: count, amount (NULL and NaN
    skipped) and highest probability x 100, with display strings.

    A global streaming aggregation keeps the three partial aggregates as state
    (combined map-side in each micro-batch); after every batch the updated
    totals are written once to ``sink/batch_id=<n>``, so a replayed batch
    changes nothing and a restart resumes from the checkpoint without counting
    a message twice.
    """
    decoded = decoded_alert_stream(alerts)
    a = F.col("amount")
    totals = decoded.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.coalesce(F.sum(F.when(~F.isnan(a), a)), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.max("fraud_probability") * F.lit(100.0), F.lit(0.0)).alias("max_probability_pct"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(A.with_kpi_text(batch), _batch_folder(sink, batch_id))

    return (start_writer(totals, checkpoint, trigger).outputMode("complete")
            .foreachBatch(write).start())


def monitor_alert_kpis(alerts: DataFrame, sink: str, checkpoint: str, last_n: int = 50,
                       trigger: dict | None = None) -> StreamingQuery:
    """Dashboard KPIs over the latest ``last_n`` alerts, refreshed per batch.

    State is the latest ``last_n`` alerts, kept as a small table per batch
    under ``sink/latest``. Each micro-batch merges its own top-``last_n``
    (a distributed top-k) with the state in the previous batch's folder (batch ids
    are consecutive, so no other folder is listed or read), writes the new
    state and the KPIs (``sink/kpis``) under its batch id once, so replays
    change nothing and restarts resume from the checkpoint.
    """
    decoded = decoded_alert_stream(alerts).select(
        *A.ARRIVAL_ORDER, "amount", "fraud_probability")
    state_root, kpi_root = f"{sink.rstrip('/')}/latest", f"{sink.rstrip('/')}/kpis"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = A.latest_alerts(batch, last_n)
        if batch_id > 0:
            previous = spark.read.schema(merged.schema).parquet(_batch_folder(state_root, batch_id - 1))
            merged = A.latest_alerts(previous.unionByName(merged), last_n)
        write_batch_output(merged, _batch_folder(state_root, batch_id))
        latest = spark.read.parquet(_batch_folder(state_root, batch_id))
        write_batch_output(A.kpi_values(latest), _batch_folder(kpi_root, batch_id))

    return start_writer(decoded, checkpoint, trigger).foreachBatch(write).start()


def read_kpis(spark: SparkSession, sink: str, kind: str | None = "kpis") -> DataFrame:
    """The newest KPI row written by :func:`monitor_alert_kpis` (``kind``
    'kpis') or :func:`alert_running_totals` (``kind`` None). No batch yet
    means no alerts: zeros."""
    root = f"{sink.rstrip('/')}/{kind}" if kind else sink
    latest = latest_batch(spark, root)
    if latest is None:
        empty = spark.createDataFrame([], "amount double, fraud_probability double")
        return A.kpi_values(empty)
    return latest.select(*KPI_COLUMNS)


def stream_window_totals(messages: DataFrame, sink: str, checkpoint: str, lateness: str = "3 days",
                         size: str = "1 hour", slide: str = "15 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Per user and sliding window on the transaction stream: count, total and
    mean amount, each window emitted once after the watermark (max event time
    minus ``lateness``) passes its end, and appended to a Parquet sink."""
    rows = (decoded_messages(messages)
            .withColumn("tx_timestamp", strict_event_time("timestamp"))
            .withWatermark("tx_timestamp", lateness)
            .where(F.col("user_id").isNotNull() & F.col("tx_timestamp").isNotNull()))
    windows = sliding_window_totals(rows, size, slide)
    return (start_writer(windows, checkpoint, trigger).format("parquet").outputMode("append")
            .option("path", sink).start())


def monitor_transaction_topic(messages: DataFrame, sink: str, checkpoint: str, late_seconds: int = 60,
                              trigger: dict | None = None) -> StreamingQuery:
    """Per topic partition and hour of arrival: messages, those that don't decode at all
    (``malformed``) or lack some fields (``incomplete``), and the delay from event time to
    arrival.

    Every batch writes the hours that it changed; ``sources.tables.read_latest_rows``
    reads the figures by ``kafka_partition`` and ``hour_start``. Counts are combined in
    each task before they meet, so a busy partition or hour is no hot spot.
    """
    decoded = decode_transactions(messages, keep=ARRIVAL)
    missing = sum((F.col(f).isNull().cast("int") for f in TRANSACTION_FIELDS), F.lit(0))
    micros = F.unix_micros("broker_time") - F.unix_micros(strict_event_time("timestamp"))
    rows = decoded.select("kafka_partition", F.date_trunc("hour", "broker_time").alias("hour_start"), missing.alias("missing"), micros.alias("delay_micros"))
    rows = rows.withColumn("delay", F.expr("(delay_micros - pmod(delay_micros, 1000000L)) div 1000000L"))
    report = rows.groupBy("kafka_partition", "hour_start").agg(
        F.count("*").alias("messages"), F.count_if(F.col("missing") == len(TRANSACTION_FIELDS)).alias("malformed"),
        F.count_if(F.col("missing").between(1, len(TRANSACTION_FIELDS) - 1)).alias("incomplete"),
        F.count_if(F.col("delay") > late_seconds).alias("late"), F.max("delay").alias("max_delay_seconds"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, _batch_folder(sink, batch_id))

    return start_writer(report, checkpoint, trigger).outputMode("update").foreachBatch(write).start()
