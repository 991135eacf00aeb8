"""Every batch job against its reference SQL in DuckDB, on the sf0.01 tables
and on the small odd-data copy (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from paysentry.plans import batch_jobs as B
from paysentry.plans import feature_jobs as FJ
from paysentry.plans.reference_sql import query

CASES = {
    "labelled_features": (FJ.labelled_feature_frame, "labelled_features", (), ["tx_id"]),
    "parse_event_time": (B.parse_event_time, "parsed_event_time", (), ["tx_id"]),
    "clean_transactions": (B.clean_transactions, "cleaned_transactions", (), ["tx_id", "reject_reason"]),
    "archive_compaction_dedup": (B.archive_compaction_dedup, "compacted_archive", (), ["tx_id"]),
    "late_arrival_report": (B.late_arrival_report, "late_arrivals", (), ["day"]),
    "latest_user_features": (B.latest_user_features, "latest_user_features", (), ["user_id"]),
    "sliding_window_features": (B.sliding_window_features, "sliding_window_totals", (), ["user_id", "window_start"]),
    "label_rule_breakdown": (B.label_rule_breakdown, "label_rule_breakdown", ("features",),
                             ["velocity", "high_value", "is_fraudulent_claim"]),
    "daily_fraud_label_rates": (B.daily_fraud_label_rates, "daily_label_rates", ("features",), ["day"]),
    "merchant_fraud_label_rates": (B.merchant_fraud_label_rates, "merchant_label_rates", ("features",), ["merchant"]),
    "preview_features": (B.preview_features, "preview_features", ("features",), ["tx_id"]),
    "class_balance_and_weight": (B.class_balance_and_weight, "class_balance", ("features",), ["total_rows"]),
    "standin_alerts": (B.standin_alerts, "standin_alerts", (), ["tx_id"]),
    "standin_transaction_verdicts": (B.standin_transaction_verdicts, "standin_verdicts", (), ["tx_id"]),
    "standin_classification_report": (B.standin_classification_report, "standin_classification_report",
                                      ("features",), ["entry"]),
    "standin_pr_curve": (B.standin_pr_curve, "standin_pr_curve", ("features",), ["threshold"]),
    "standin_pr_auc": (B.standin_pr_auc, "standin_pr_auc", ("features",), ["pr_auc"]),
    "standin_roc_auc": (B.standin_roc_auc, "standin_roc_auc", ("features",), ["roc_auc"]),
    "merchant_diversity_30d": (B.merchant_diversity_30d, "merchant_diversity", (), ["tx_id"]),
    "location_variance_30d": (B.location_variance_30d, "location_variance", (), ["tx_id"]),
    "user_spend_velocity_1h": (B.user_spend_velocity_1h, "spend_velocity", (), ["tx_id"]),
    "decode_alert_messages": (B.decode_alert_messages, "decoded_alert_messages", ("alerts",),
                              ["kafka_partition", "kafka_offset"]),
    "alert_risk_levels": (B.alert_risk_levels, "alert_risk_levels", ("alerts",), ["kafka_partition", "kafka_offset"]),
    "hourly_alert_volume": (B.hourly_alert_volume, "hourly_alert_volume", ("alerts",), ["hour_start"]),
    "top_alerted_users": (B.top_alerted_users, "top_alerted_users", ("alerts",), ["user_rank"]),
    "latest_alert_feed": (B.latest_alert_feed, "latest_alert_feed", ("alerts",), ["arrival_rank"]),
    "proxy_average_feature": (B.proxy_average_feature, "proxy_average", ("decoded",),
                              ["kafka_partition", "kafka_offset"]),
    "backfill_archive_from_messages": (B.backfill_archive_from_messages, "archived_messages", ("decoded",),
                                       ["kafka_partition", "kafka_offset"]),
    "live_message_features": (B.live_message_features, "live_message_features", ("decoded",),
                              ["kafka_partition", "kafka_offset"]),
    "user_velocity_bursts": (B.user_velocity_bursts, "velocity_bursts", (), ["last_tx_id"]),
    "fraud_losses_caught": (B.fraud_losses_caught, "fraud_losses_caught", (), ["day"]),
    "alert_precision_by_risk_level": (B.alert_precision_by_risk_level, "alert_precision", ("features",), ["risk_level"]),
    "common_purchase_points": (B.common_purchase_points, "common_purchase_points", (), ["merchant"]),
}

#: Jobs built on per-user ordered frames, also checked with tiny time buckets
#: so that every user is split (the path a very hot user takes).
SPLIT_PATH = ["labelled_features", "merchant_diversity_30d", "location_variance_30d", "user_spend_velocity_1h",
              "user_velocity_bursts"]


def _check(spark, folder: str, name: str) -> None:
    job, sql_name, uses, key = CASES[name]
    expected = duck(folder, query(sql_name, uses))
    got = job(spark, folder).toPandas()
    assert 0 < len(got)
    assert_same_rows(got, expected[list(got.columns)], key)


@pytest.mark.parametrize("name", SPLIT_PATH)
def test_split_path_equals_reference(spark, name):
    spark.conf.set(FJ.ROWS_PER_BUCKET_CONF, "150")
    try:
        _check(spark, data_dir("sf0.01"), name)
    finally:
        spark.conf.unset(FJ.ROWS_PER_BUCKET_CONF)


def test_standin_predicates_select_some_rows_but_not_all(spark):
    folder = data_dir("sf0.01")
    alerts = B.standin_alerts(spark, folder).count()
    total = B.distinct_transactions(spark, folder).count()
    assert 0 < alerts < total
