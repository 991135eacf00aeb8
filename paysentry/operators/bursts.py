"""Bursts of payments: several within minutes, the last of them large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions import amount_cents
from paysentry.operators.features import with_event_time
from paysentry.operators.ordering import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    KEY,
    attach_bucket_widths,
    bucket_of,
    previous_in_order,
    surrogate_key,
)

#: Seconds after which a new run starts, payments in a burst, and the amount that ends one.
MOST_GAP, LEAST_PAYMENTS, LARGE_AMOUNT = 300, 4, 3000.0


def velocity_bursts(archive: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per burst of a user.

    A run ends with a large amount or before a gap; it is a burst if it is long
    enough and its last amount is large. Rows without a user, a parsed time or a
    finite amount take no part. Runs are named by their first row, which is carried
    over the time buckets that a busy user's rows are spread on, so neither a user
    nor a run is ever held in one task.
    """
    rows = (with_event_time(archive.select("tx_id", "user_id", "timestamp", "amount"), second="_sec")
            .where(F.col("user_id").isNotNull() & F.col("_sec").isNotNull() & amount_cents("amount").isNotNull())
            .withColumn(KEY, surrogate_key("user_id")))
    rows = attach_bucket_widths(rows, KEY, "_sec", rows_per_bucket)
    rows = (rows.withColumn(BUCKET, bucket_of(F.col("_sec"), F.col("tx_id")))
            .select("tx_id", "user_id", "amount", "_sec", KEY, BUCKET).repartition(KEY, BUCKET).distinct())
    rows = previous_in_order(rows, ["_sec", "tx_id"], ["amount"], out="_prev")
    starts = (F.col("_prev").isNull() | (F.col("_sec") - F.col("_prev._sec") > MOST_GAP)
              | (F.col("_prev.amount") > LARGE_AMOUNT))
    runs = _with_latest(rows.withColumn("_start", F.when(starts, F.struct("_sec", "tx_id"))), "_start", "_run")
    last = F.max(F.struct("_sec", "tx_id", "amount"))
    bursts = runs.groupBy("user_id", "_run").agg(
        last.alias("last"), F.count(F.lit(1)).alias("payments"), F.sum(amount_cents("amount")).alias("cents"))
    return bursts.where((F.col("payments") >= LEAST_PAYMENTS) & (F.col("last.amount") > LARGE_AMOUNT)).select(
        F.col("last.tx_id").alias("last_tx_id"), "user_id", F.timestamp_seconds("_run._sec").alias("burst_start"),
        F.timestamp_seconds("last._sec").alias("burst_end"), "payments", F.col("last.amount").alias("last_amount"),
        (F.col("cents") / 100.0).alias("total_amount"))


def _with_latest(rows: DataFrame, mark: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-NULL ``mark`` of the key up to the row. Marks grow
    with the order of time and id."""
    inside = Window.partitionBy(KEY, BUCKET).orderBy("_sec", "tx_id")
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(KEY, BUCKET).agg(F.max(mark).alias("_mark")).select(
        KEY, BUCKET, F.max("_mark").over(earlier).alias("_carried"))
    local = rows.withColumn("_local", F.max(mark).over(inside))
    return local.join(carried, [KEY, BUCKET], "left").select(*rows.columns, F.coalesce("_local", "_carried").alias(out))
