"""What became of alerts and of fraud that cardholders reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions import amount_cents, risk_level, strict_event_time, utc_date
from paysentry.operators.evaluation import pr_auc
from paysentry.operators.labels import LABEL
from paysentry.operators.ordering import BROADCAST_KEY_LIMIT
from paysentry.session import cut_lineage


def fraud_losses_caught(archive: DataFrame, alerts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per day of payment, the payments reported as fraud and how many of them were
    alerted, with their amounts. Payments without a parsed time have day NULL;
    repeated reports, alerts and archive rows count once."""
    fraud = chargebacks.where("reason = 'fraud'").select("tx_id").distinct()
    alerted = alerts.select("tx_id").distinct().withColumn("_caught", F.lit(True))
    payments = archive.select("tx_id", "timestamp", "amount").join(fraud, "tx_id", "left_semi").distinct()
    cents, caught = F.coalesce(amount_cents("amount"), F.lit(0)), F.col("_caught").isNotNull()
    return (payments.join(alerted, "tx_id", "left")
            .groupBy(utc_date(strict_event_time("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("fraud_payments"), F.count_if(caught).alias("caught_payments"),
                 (F.sum(cents) / 100.0).alias("fraud_amount"),
                 (F.sum(F.when(caught, cents).otherwise(0)) / 100.0).alias("caught_amount")))


def quality_on_reported_fraud(scored: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """One row: how well ``scored`` (one row per ``tx_id``, with ``fraud_probability``
    and ``is_fraud``) finds the payments that cardholders reported as fraud. Repeated
    reports count once, those of other payments not at all."""
    fraud = chargebacks.where("reason = 'fraud'").select("tx_id").distinct().withColumn("_reported", F.lit(1))
    rows = cut_lineage(scored.join(fraud, "tx_id", "left").select(
        "fraud_probability", "is_fraud", F.coalesce("_reported", F.lit(0)).alias("reported")))
    area = pr_auc(rows, label="reported", score="fraud_probability").first()[0]
    flagged, reported = F.col("is_fraud") == 1, F.col("reported") == 1
    counts = rows.agg(F.count(F.lit(1)).alias("transactions"), F.count_if(reported).alias("fraud_transactions"),
                      F.count_if(flagged).alias("flagged"), F.count_if(flagged & reported).alias("caught"))
    share = lambda of: F.when(F.col(of) > 0, F.col("caught") / F.col(of)).otherwise(F.lit(0.0))
    return counts.select("*", share("flagged").alias("precision"), share("fraud_transactions").alias("recall"),
                         F.lit(float(area)).alias("pr_auc"))


def with_reported_fraud(rows: DataFrame, chargebacks: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``out``: 1 if a cardholder reported the payment as fraud, else 0."""
    fraud = chargebacks.where("reason = 'fraud' AND tx_id IS NOT NULL").select("tx_id").distinct().withColumn("_reported", F.lit(1))
    return rows.join(fraud, "tx_id", "left").withColumn(out, F.coalesce("_reported", F.lit(0))).drop("_reported")


def common_purchase_points(archive: DataFrame, chargebacks: DataFrame, seconds: int = 2_592_000) -> DataFrame:
    """Per merchant, its customers and how many of them paid there within ``seconds``
    before their first reported fraud: where many did, cards may have been stolen.

    A customer's payments to a merchant become one row before merchants are counted.
    Few customers have reported fraud, and only their payments are compared with it.
    """
    reported = with_reported_fraud(archive.select("tx_id", "timestamp", "user_id", "merchant").distinct(), chargebacks, "_fraud")
    rows = reported.select("user_id", "merchant", F.unix_seconds(strict_event_time("timestamp")).alias("_sec"), "_fraud").where(
        "user_id IS NOT NULL AND _sec IS NOT NULL")
    rows = cut_lineage(rows)
    first = rows.where("_fraud = 1").groupBy("user_id").agg(F.min("_sec").alias("_first"))
    first = F.broadcast(first) if first.count() <= BROADCAST_KEY_LIMIT else first
    before = F.coalesce((F.col("_first") - F.col("_sec")).between(1, seconds), F.lit(False))
    customers = (rows.where("merchant IS NOT NULL").join(first, "user_id", "left")
                 .groupBy("merchant", "user_id").agg(F.max(before).alias("_victim")))
    counted = customers.groupBy("merchant").agg(F.count("*").alias("users"), F.count_if("_victim").alias("later_victims"))
    return counted.withColumn("victim_share", F.col("later_victims") / F.col("users"))


def alert_precision(alerts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per risk level, how many published alerts point to an archived transaction and
    which share of those carries the rule label (NULL if none does point to one).

    Alerts are counted per transaction first, so that neither often repeated alerts
    nor those without a transaction crowd the join.
    """
    counted = alerts.groupBy("tx_id", risk_level("fraud_probability").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("alerts"))
    joined = counted.join(labelled.select("tx_id", LABEL), "tx_id", "left")
    known = F.when(F.col(LABEL).isNotNull(), F.col("alerts")).otherwise(0)
    right = F.when(F.col(LABEL) == 1, F.col("alerts")).otherwise(0)
    levels = joined.groupBy("risk_level").agg(F.sum("alerts").alias("alerts"), F.sum(known).alias("matched_alerts"),
                                              F.sum(right).alias("labelled_alerts"))
    share = F.when(F.col("matched_alerts") > 0, F.col("labelled_alerts") / F.col("matched_alerts"))
    return levels.withColumn("alert_precision", share)
