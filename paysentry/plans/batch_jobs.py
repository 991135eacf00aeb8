"""Batch jobs over the archive and the topic dumps.

Every function takes ``(spark, data_dir)`` and returns the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions import proxy_average, risk_percent, strict_event_time
from paysentry.operators import alerts as A
from paysentry.operators import evaluation as E
from paysentry.operators import features as FT
from paysentry.operators import outcomes as O
from paysentry.operators import quality as Q
from paysentry.operators import reports as R
from paysentry.operators.bursts import velocity_bursts
from paysentry.operators.labels import LABEL
from paysentry.operators.model import class_balance, stratified_split
from paysentry.plans.feature_jobs import archive, labelled_feature_frame, rows_per_bucket
from paysentry.session import cut_lineage, work_folder
from paysentry.sources.messages import decode_alerts, decode_transactions, encode_transactions
from paysentry.sources.tables import read_history, read_messages, read_replaced, replace_table, table_path, write_table


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction topic dump."""
    return read_messages(spark, table_path(data_dir, "payment_messages"))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topic dump, decoded; the raw payload is kept as ``value``."""
    raw = read_messages(spark, table_path(data_dir, "alert_messages"))
    return decode_alerts(raw, keep=["kafka_partition", "kafka_offset", "broker_time", "value"])


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive row per ``tx_id``."""
    return FT.dedupe_transactions(archive(spark, data_dir))


# --- archive quality -------------------------------------------------------

def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct transaction's strictly parsed event time and epoch second."""
    rows = archive(spark, data_dir).select("tx_id", "timestamp").distinct()
    ts = strict_event_time("timestamp")
    return rows.select("tx_id", "timestamp", ts.alias("tx_timestamp"),
                       F.unix_seconds(ts).alias("event_second"))


def clean_transactions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate every archive row. Writes one table partitioned by ``status``:
    ``status=clean`` holds the valid rows, ``status=quarantine`` the rejected
    rows with their reason. Returns every row with its reason."""
    out_path = out_path or work_folder(spark, "clean_transactions")
    classified = Q.clean_transactions(archive(spark, data_dir))
    status = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_table(classified.withColumn("status", status), out_path, partition_by=["status"])
    return read_history(spark, out_path).drop("status")


def archive_compaction_dedup(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compact the archive to one row per ``tx_id``, written partitioned by
    event date; a rerun puts a new version of the table in its place."""
    out_path = out_path or work_folder(spark, "compacted_archive")
    compacted = Q.compact_archive(archive(spark, data_dir))
    replace_table(compacted, out_path, partition_by=["event_date"])
    cols = ["tx_id", "timestamp", "user_id", "amount", "merchant", "location", "received_at", "event_date"]
    return read_replaced(spark, out_path).select(*cols)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows, unparsed rows and the worst delay."""
    return Q.late_arrival_report(archive(spark, data_dir))


# --- features and label audits ---------------------------------------------

def latest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user hourly count and 30-day average as of the last event."""
    return R.latest_user_features(archive(spark, data_dir))


def merchant_diversity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants in each transaction's trailing 30 days."""
    return FT.merchant_diversity(archive(spark, data_dir), rows_per_bucket=rows_per_bucket(spark))


def location_variance_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct locations in 30 days and whether the location changed."""
    return FT.location_variance(archive(spark, data_dir), rows_per_bucket=rows_per_bucket(spark))


def user_spend_velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend and seconds since the previous transaction."""
    return FT.spend_velocity(archive(spark, data_dir), rows_per_bucket=rows_per_bucket(spark))


def sliding_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, one-hour windows every 15 minutes: count, total, mean."""
    return R.sliding_window_features(archive(spark, data_dir))


def label_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule firings against the noisy label."""
    return R.label_rule_breakdown(labelled_feature_frame(spark, data_dir))


def daily_fraud_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rates per event day."""
    return R.daily_label_rates(labelled_feature_frame(spark, data_dir))


def merchant_fraud_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rates and users per merchant."""
    return R.merchant_label_rates(labelled_feature_frame(spark, data_dir))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten feature rows with the smallest ``tx_id``."""
    return R.preview_features(labelled_feature_frame(spark, data_dir))


def class_balance_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and the fraud class weight."""
    return class_balance(labelled_feature_frame(spark, data_dir))


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the labelled features, stratified by label."""
    # Two passes read the (tx_id, label) pairs (class counts, then ranks), so
    # they are materialised once instead of recomputing the features.
    feats = cut_lineage(labelled_feature_frame(spark, data_dir).select("tx_id", F.col(LABEL).alias("label")))
    return stratified_split(feats, label="label").select("tx_id", "label", "split")


# --- stand-in score: alert routing and metric code --------------------------

def _standin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_standin_score(labelled_feature_frame(spark, data_dir))


def standin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts routed on the stand-in score, as seven-field payloads with tx_id."""
    scored = A.with_standin_score(distinct_transactions(spark, data_dir))
    return A.alert_payload(A.filter_alerts(scored), id_cols=["tx_id"])


def standin_transaction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction marked ALERT or CLEAN under the stand-in score."""
    return A.transaction_verdicts(A.with_standin_score(distinct_transactions(spark, data_dir)),
                                  risk=risk_percent("amount"))


def standin_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the stand-in score against the rule labels."""
    return E.classification_report(_standin_scored(spark, data_dir), label=LABEL, prediction="is_fraud")


def standin_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR curve of the stand-in score against the rule labels."""
    return E.pr_curve(_standin_scored(spark, data_dir), label=LABEL, score="fraud_probability")


def standin_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR-AUC of the stand-in score, four decimals."""
    return E.pr_auc(_standin_scored(spark, data_dir), label=LABEL, score="fraud_probability")


def standin_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of the stand-in score."""
    return E.roc_auc(_standin_scored(spark, data_dir), label=LABEL, score="fraud_probability")


def approx_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned PR-AUC of the stand-in score, for very large tables."""
    return E.approx_pr_auc(_standin_scored(spark, data_dir), label=LABEL, score="fraud_probability")


# --- topics ----------------------------------------------------------------

def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert topic decoded with the fixed seven-field schema."""
    return alert_messages(spark, data_dir).drop("value")


def alert_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert graded HIGH, MEDIUM or LOW."""
    return A.alert_risk_levels(alert_messages(spark, data_dir))


def hourly_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume per hour of arrival."""
    return A.hourly_alert_volume(alert_messages(spark, data_dir))


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most distinct alerts."""
    return A.top_alerted_users(alert_messages(spark, data_dir))


def alert_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate quantiles of the transaction-to-alert delay."""
    return A.alert_delay_quantiles(alert_messages(spark, data_dir))


def latest_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most recently arrived alerts, newest first."""
    return A.alert_feed(alert_messages(spark, data_dir))


def proxy_average_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history-free stand-in for the 30-day average on each message."""
    decoded = decode_transactions(payment_messages(spark, data_dir))
    return decoded.select("kafka_partition", "kafka_offset", "amount",
                          proxy_average("amount").alias("proxy_avg_amount_30d"))


def replay_transactions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Encode every archive row as one unkeyed JSON message and write the
    messages to a folder sink (one ``value`` per row); returns them with
    their ``tx_id``."""
    out_path = out_path or work_folder(spark, "replay")
    messages = encode_transactions(archive(spark, data_dir), key_cols=["tx_id"])
    write_table(messages, out_path)
    return read_history(spark, out_path)


def backfill_archive_from_messages(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Merge the decoded topic dump into the message archive keyed by
    (partition, offset), twice; the second merge changes nothing. Returns the
    archive."""
    from paysentry.streaming.archive import backfill_archive

    archive_path = archive_path or f"{work_folder(spark, 'message_archive')}/archive"
    dump = payment_messages(spark, data_dir)
    backfill_archive(spark, dump, archive_path)
    return backfill_archive(spark, dump, archive_path)


# --- live traffic against training data --------------------------------------

#: Offset that keeps message ids apart from archive ids (archive ids are
#: non-negative; message ids are negative).
_MESSAGE_ID_BASE = 1 << 40


def live_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly count and 30-day average of every topic message, computed
    in batch over one combined table: the distinct archive rows plus every
    decoded message (each message one row, repeats included). These are the
    features the live scorer sees with full history."""
    decoded = decode_transactions(payment_messages(spark, data_dir))
    message_id = -(F.col("kafka_partition").cast("long") * F.lit(_MESSAGE_ID_BASE) + F.col("kafka_offset")) - 1
    messages = decoded.select(message_id.alias("tx_id"), "timestamp", "user_id", "amount", "merchant", "location",
                              F.col("broker_time").alias("received_at"))
    combined = distinct_transactions(spark, data_dir).unionByName(messages)
    feats = FT.trailing_features(combined, rows_per_bucket=rows_per_bucket(spark)).where(F.col("tx_id") < 0)
    part = F.floor((-F.col("tx_id") - 1) / F.lit(_MESSAGE_ID_BASE)).cast("int")
    offset = (-F.col("tx_id") - 1) - part.cast("long") * F.lit(_MESSAGE_ID_BASE)
    return feats.select(part.alias("kafka_partition"), offset.alias("kafka_offset"), "user_id", "amount",
                        "user_tx_count_1h", "user_avg_amount_30d")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of the three model features: the archive's labelled
    features (what the model was trained on) against the live topic's features
    computed over full history."""
    from paysentry.operators.drift import population_stability
    from paysentry.operators.model import FEATURES

    reference = labelled_feature_frame(spark, data_dir).select(*FEATURES)
    current = live_message_features(spark, data_dir).select(*FEATURES)
    return population_stability(cut_lineage(reference), cut_lineage(current), FEATURES)


# --- bursts and outcomes -------------------------------------------------------

def user_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of four or more payments within minutes that end in a large amount, the
    pattern of a stolen card that is tried out and then emptied."""
    return velocity_bursts(archive(spark, data_dir), rows_per_bucket(spark))


def fraud_losses_caught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how much of the fraud that cardholders reported had been alerted."""
    return O.fraud_losses_caught(archive(spark, data_dir), read_history(spark, table_path(data_dir, "alert_history")),
                                 read_history(spark, table_path(data_dir, "chargebacks")))


def alert_precision_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether alerts of a higher risk level are right more often."""
    return O.alert_precision(read_history(spark, table_path(data_dir, "alert_history")),
                             labelled_feature_frame(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how many of their customers suffered fraud within 30 days of paying there."""
    return O.common_purchase_points(archive(spark, data_dir), read_history(spark, table_path(data_dir, "chargebacks")))
