"""Audit reports over the labelled feature table and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions import amount_cents, rounded_mean, strict_event_time, utc_date
from paysentry.operators.labels import LABEL, high_value, velocity_spike


def _cent_sum(amount: str = "amount"):
    """Exact sum of the finite amounts, in currency units; NULL if none."""
    c = amount_cents(amount)
    return F.when(F.count(c) > 0, F.sum(c) / F.lit(100.0))


def label_rule_breakdown(features: DataFrame, count_above: int = 3, ratio: float = 1.5,
                         amount_above: float = 3000.0) -> DataFrame:
    """How often each rule fires and how the noisy label falls across the rule
    combinations: one row per occurring (velocity, high_value, label)."""
    return (features.select(velocity_spike(count_above, ratio).alias("velocity"),
                            high_value(amount_above).alias("high_value"), F.col(LABEL))
            .groupBy("velocity", "high_value", LABEL)
            .agg(F.count(F.lit(1)).alias("rows")))


def daily_label_rates(features: DataFrame) -> DataFrame:
    """Per UTC event day (NULL for unparsed times): transactions, fraud labels,
    fraud share and the exact sum of finite amounts."""
    return (features.groupBy(utc_date("tx_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col(LABEL)).cast("long").alias("fraud_labels"),
                 _cent_sum().alias("total_amount"))
            .select("day", "transactions", "fraud_labels",
                    (F.col("fraud_labels") / F.col("transactions")).alias("fraud_rate"), "total_amount"))


def merchant_label_rates(features: DataFrame) -> DataFrame:
    """Per merchant (exact text; NULL is one group): transactions, fraud labels,
    fraud share and distinct users."""
    return (features.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col(LABEL)).cast("long").alias("fraud_labels"),
                 F.count_distinct("user_id").alias("users"))
            .select("merchant", "transactions", "fraud_labels",
                    (F.col("fraud_labels") / F.col("transactions")).alias("fraud_rate"), "users"))


def preview_features(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``tx_id``: a repeatable preview, planned
    as a distributed top-k."""
    return (features.select("tx_id", "timestamp", "user_id", "amount", "user_tx_count_1h",
                            "user_avg_amount_30d", LABEL)
            .orderBy("tx_id").limit(n))


def latest_user_features(archive: DataFrame, count_seconds: int = 3600,
                         avg_seconds: int = 2_592_000) -> DataFrame:
    """Each user's hourly count and 30-day average as of the archive's last
    parsed event time, to seed a live scorer's per-user state.

    ``as_of`` is one scalar (the largest parsed time), fetched first so that it
    becomes a literal the scan can use for pruning. The last-transaction time
    needs no deduplication; the frame statistics deduplicate only the rows of
    the last 30 days.
    """
    timed = archive.select("tx_id", "user_id", "amount",
                           strict_event_time("timestamp").alias("_ts")).where(F.col("_ts").isNotNull())
    as_of = timed.agg(F.max("_ts")).first()[0]
    empty_schema = "user_id string, as_of timestamp, tx_count_1h bigint, avg_amount_30d double, last_tx_time timestamp"
    if as_of is None:
        return archive.sparkSession.createDataFrame([], empty_schema)
    as_of_lit = F.lit(as_of).cast("timestamp")
    sec = F.unix_seconds(F.col("_ts"))
    as_of_sec = F.unix_seconds(as_of_lit)

    last = timed.groupBy("user_id").agg(F.max("_ts").alias("last_tx_time"))
    recent = (timed.where(sec >= as_of_sec - F.lit(avg_seconds))
              .select("tx_id", "user_id", sec.alias("_sec"), amount_cents("amount").alias("_c"))
              .distinct())
    in_hour = F.col("_sec") >= as_of_sec - F.lit(count_seconds)
    stats = recent.groupBy("user_id").agg(
        F.count(F.when(in_hour, F.col("_c"))).alias("tx_count_1h"),
        F.count("_c").alias("_n"), F.sum("_c").alias("_s"))
    joined = last.join(stats, on=last["user_id"].eqNullSafe(stats["user_id"]), how="left")
    return joined.select(
        last["user_id"], as_of_lit.alias("as_of"),
        F.coalesce(F.col("tx_count_1h"), F.lit(0)).cast("long").alias("tx_count_1h"),
        rounded_mean(F.col("_s"), F.col("_n")).alias("avg_amount_30d"),
        F.col("last_tx_time"))


def sliding_window_totals(rows: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                          time_col: str = "tx_timestamp", key_col: str = "user_id") -> DataFrame:
    """Per key and sliding window ``[start, start + size)`` with starts every
    ``slide``: rows, exact sum of finite amounts and their mean (NULL if none).
    Tumbling windows when ``slide`` equals ``size``. Works on tables and on
    watermarked streams."""
    c = amount_cents("amount")
    return (rows.groupBy(F.col(key_col), F.window(time_col, size, slide).alias("_w"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.count(c).alias("_n"), F.sum(c).alias("_s"))
            .select(F.col(key_col), F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "tx_count",
                    F.when(F.col("_n") > 0, F.col("_s") / F.lit(100.0)).alias("total_amount"),
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n") / F.lit(100.0)).alias("avg_amount")))


def sliding_window_features(archive: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Sliding-window totals over the distinct archive rows with a user and a
    parsed time."""
    rows = (archive.select("tx_id", "user_id", "amount", strict_event_time("timestamp").alias("tx_timestamp"))
            .where(F.col("user_id").isNotNull() & F.col("tx_timestamp").isNotNull())
            .distinct())
    return sliding_window_totals(rows, size, slide)
