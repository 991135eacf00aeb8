"""Validation, compaction and arrival-delay reports for the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions import finite_amount, strict_event_time, utc_date

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ["missing_user", "bad_time", "bad_amount", "repeated_tx_id"]

#: A text of nothing but white space of any kind, no-break spaces included.
BLANK = r"^[\s\p{Z}\x{85}]*\z"


def clean_transactions(archive: DataFrame, order_col: str = "received_at") -> DataFrame:
    """Add ``reject_reason``: the first failing check, or NULL for a valid row.

    * ``missing_user``: user NULL or blank after trimming white space;
    * ``bad_time``: event time missing or not strictly ``yyyy-MM-dd HH:mm:ss``;
    * ``bad_amount``: amount missing, NaN or infinite;
    * ``repeated_tx_id``: an earlier copy of the same ``tx_id`` exists.

    Nothing is normalised; negative amounts and odd user spellings are valid.
    The copy check is a window per ``tx_id``; copies are few per id, so the
    partitions stay small whatever the skew in users.
    """
    first_copy = F.row_number().over(Window.partitionBy("tx_id").orderBy(order_col)) == 1
    reason = (F.when(F.col("user_id").isNull() | F.col("user_id").rlike(BLANK), F.lit("missing_user"))
              .when(strict_event_time("timestamp").isNull(), F.lit("bad_time"))
              .when(finite_amount("amount").isNull(), F.lit("bad_amount"))
              .when(~first_copy, F.lit("repeated_tx_id")))
    return archive.withColumn("reject_reason", reason)


def split_clean(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows (no reason, reason column dropped) and the quarantined
    rows with their reason."""
    clean = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    quarantine = classified.where(F.col("reject_reason").isNotNull())
    return clean, quarantine


def compact_archive(archive: DataFrame) -> DataFrame:
    """One row per ``tx_id`` plus ``event_date``, the UTC date of the strictly
    parsed event time (NULL if it does not parse). Producer retries carry a
    new ``tx_id`` and stay separate rows.

    The rows are range-partitioned by (event date, tx_id): copies of a row meet
    in one partition, so the same shuffle serves deduplication and a
    date-partitioned write in which each task holds a bounded, contiguous
    slice of one or a few dates (never a whole day of a large archive).
    """
    dated = archive.withColumn("event_date", utc_date(strict_event_time("timestamp")))
    return dated.repartitionByRange("event_date", "tx_id").distinct()


def late_arrival_report(archive: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per UTC arrival day: transactions, late ones (delay above
    ``late_after_seconds``), ones without a usable event time, and the worst
    delay in whole seconds rounded down."""
    event = strict_event_time("timestamp")
    delay = F.floor((F.unix_micros(F.col("received_at")) - F.unix_micros(event)) / F.lit(1_000_000))
    rows = archive.select("tx_id", "timestamp", "received_at").distinct().select(
        utc_date("received_at").alias("day"), event.isNull().alias("_unparsed"),
        delay.cast("long").alias("_delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > F.lit(late_after_seconds)).alias("late_rows"),
        F.count_if(F.col("_unparsed")).alias("unparsed_rows"),
        F.max("_delay").alias("max_delay_seconds"))
