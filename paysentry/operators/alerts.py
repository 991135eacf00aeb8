"""Alert routing, grading and monitoring summaries.

Scores come from a model or, for testing the routing and metric code without
training, from the deterministic stand-in score
(:func:`paysentry.functions.standin_probability`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions import (
    hour_start,
    money_text,
    percent_text,
    risk_level,
    shortest_percent_text,
    standin_probability,
    strict_event_time,
    utc_date,
)
from paysentry.sources.schemas import TRANSACTION_FIELDS

#: Arrival order of topic messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ["broker_time", "kafka_partition", "kafka_offset"]


def with_standin_score(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the stand-in ``fraud_probability`` and the 0/1 ``is_fraud``
    (probability strictly above ``threshold``; NULL predicts 0)."""
    p = standin_probability("amount")
    return df.withColumn("fraud_probability", p).withColumn(
        "is_fraud", F.coalesce((p > F.lit(threshold)).cast("int"), F.lit(0)))


def filter_alerts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Transactions whose probability is strictly above ``threshold``."""
    return scored.where(F.col("fraud_probability") > F.lit(threshold))


def alert_payload(scored: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """The alert record: ids, the five raw fields unchanged (NULL stays NULL),
    ``fraud_probability`` as double and ``is_fraud`` as int."""
    return scored.select(*(id_cols or []), *TRANSACTION_FIELDS,
                         F.col("fraud_probability").cast("double").alias("fraud_probability"),
                         F.col("is_fraud").cast("int").alias("is_fraud"))


def transaction_verdicts(scored: DataFrame, threshold: float = 0.5, risk: Column | None = None) -> DataFrame:
    """Every transaction marked ``ALERT`` or ``CLEAN`` with its risk as a two-decimal
    percentage: the fraud probability, unless ``risk`` gives an exact form of it."""
    verdict = F.when(F.col("fraud_probability") > F.lit(threshold), F.lit("ALERT")).otherwise(F.lit("CLEAN"))
    return scored.select("tx_id", "user_id", "amount", verdict.alias("verdict"),
                         (F.round(F.col("fraud_probability") * 100, 2) if risk is None else risk).alias("risk_pct"))


def alert_risk_levels(alerts: DataFrame, high: float = 0.9, alert: float = 0.5) -> DataFrame:
    """Grade each decoded alert HIGH, MEDIUM or LOW."""
    return alerts.select("kafka_partition", "kafka_offset", "user_id", "fraud_probability",
                         risk_level("fraud_probability", high, alert).alias("risk_level"))


def _non_nan_sum(col: str = "amount"):
    a = F.col(col)
    return F.coalesce(F.sum(F.when(~F.isnan(a), a)), F.lit(0.0))


def _known_user():
    u = F.col("user_id")
    return F.when(u.isNotNull() & (u != F.lit("None")), u)


def hourly_alert_volume(alerts: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, distinct payloads, distinct users
    (excluding missing and the literal 'None') and the amount of every message
    whose amount is neither NULL nor NaN."""
    return (alerts.groupBy(hour_start("broker_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("value").alias("distinct_alerts"),
                 F.count_distinct(_known_user()).alias("users"),
                 _non_nan_sum().alias("total_amount")))


def top_alerted_users(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most distinct alerts (a republished payload
    counts once), ties broken by user id in binary order.

    Deduplication and the per-user aggregate are both hash aggregations with
    map-side combining; only the final ``n`` rows are ranked.
    """
    distinct_alerts = (alerts.where(_known_user().isNotNull())
                       .select("value", "user_id", "amount", "fraud_probability").distinct())
    per_user = distinct_alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alert_count"), _non_nan_sum().alias("total_amount"),
        F.max("fraud_probability").alias("max_probability"))
    top = per_user.orderBy(F.desc("alert_count"), F.asc("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("alert_count"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("user_rank"), "user_id", "alert_count", "total_amount",
                      "max_probability")


#: Percentages asked of the quantile sketch: a grid fine enough that for any
#: day with up to this many rows one grid point maps to each rank.
QUANTILE_GRID = 2000


def alert_delay_quantiles(alerts: DataFrame, accuracy: int = 10_000,
                          quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Per UTC arrival day: the number of alerts with a parsed event time and
    approximate 50th, 95th and 99th percentiles of their delay in seconds.

    ``percentile_approx`` merges mergeable sketches, so the aggregate combines
    map-side whatever the day's size. The sketch answers percentage p with the
    element of rank ceil(p n); asking it for a grid of percentages and picking,
    per day, the grid point whose rank is the nearest rank round(q n) keeps the
    answer within half a rank of q n on small days, and within 1/grid + 1/accuracy
    of n on large ones.
    """
    event = strict_event_time("timestamp")
    delay = (F.unix_micros(F.col("broker_time")) - F.unix_micros(event)) / F.lit(1_000_000.0)
    rows = alerts.select(utc_date("broker_time").alias("day"), delay.alias("_d")).where(F.col("_d").isNotNull())
    grid = [i / QUANTILE_GRID for i in range(QUANTILE_GRID + 1)]
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("_d", grid, accuracy).alias("_g"))
    n = F.col("n")

    def pick(q: float):
        rank = F.least(F.greatest(F.floor(F.lit(q) * n + F.lit(0.5)), F.lit(1)), n)
        idx = F.floor(rank / n * F.lit(QUANTILE_GRID)).cast("int")
        return F.element_at(F.col("_g"), idx + 1)

    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return per_day.select("day", "n", *[pick(q).alias(name) for q, name in zip(quantiles, names)])


def latest_alerts(alerts: DataFrame, n: int | None = 50, order: list[str] | None = None) -> DataFrame:
    """The ``n`` most recently arrived alerts (all when ``n`` is None), planned
    as a distributed top-k."""
    order = order or ARRIVAL_ORDER
    if n is None:
        return alerts
    return alerts.orderBy(*[F.desc(c) for c in order]).limit(n)


def alert_feed(alerts: DataFrame, n: int = 50, order: list[str] | None = None) -> DataFrame:
    """The dashboard feed: the latest ``n`` alerts newest first, ranked, with
    the probability shown as a shortest-form percentage."""
    order = order or ARRIVAL_ORDER
    latest = latest_alerts(alerts, n, order)
    rank = F.row_number().over(Window.orderBy(*[F.desc(c) for c in order]))
    return latest.select(rank.cast("int").alias("arrival_rank"), "kafka_partition", "kafka_offset",
                         *TRANSACTION_FIELDS,
                         shortest_percent_text("fraud_probability").alias("fraud_probability_text"))


def kpi_values(alerts: DataFrame) -> DataFrame:
    """Count, amount (NULL and NaN skipped) and highest probability x 100 of a
    set of alerts, with display strings; zeros when there are none."""
    agg = alerts.agg(F.count(F.lit(1)).alias("alert_count"), _non_nan_sum().alias("total_amount"),
                     F.coalesce(F.max("fraud_probability") * F.lit(100.0), F.lit(0.0)).alias("max_probability_pct"))
    return with_kpi_text(agg)


def with_kpi_text(kpis: DataFrame) -> DataFrame:
    """Add ``total_amount_text`` ($, thousands commas, two decimals) and
    ``max_probability_text`` (two decimals and %)."""
    return kpis.select("alert_count", "total_amount", "max_probability_pct",
                       money_text("total_amount").alias("total_amount_text"),
                       percent_text("max_probability_pct").alias("max_probability_text"))


def alert_kpis(alerts: DataFrame, last_n: int | None = 50, order: list[str] | None = None) -> DataFrame:
    """Dashboard KPIs over the latest ``last_n`` alerts (all with None)."""
    return kpi_values(latest_alerts(alerts, last_n, order))
