"""Alerts delivered once, and subscriptions from the latest offset on."""

from __future__ import annotations

import datetime
import math

import pytest

from paysentry.sources.messages import decode_alerts
from paysentry.sources.schemas import MESSAGE_SCHEMA
from paysentry.sources.tables import read_batch_outputs, read_latest_rows, read_new_messages
from paysentry.streaming import delivery
from paysentry.streaming.monitoring import monitor_transaction_topic

START = datetime.datetime(2026, 1, 1)
ALERTS = "alert_id long, tx_id long, published_at timestamp, fraud_probability double"


def _at(minutes: int) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def test_alert_is_delivered_once_though_a_batch_fails_after_publishing(spark, scratch, monkeypatch):
    # Made-up payments and alerts: repeats in one batch and in later ones, and alerts that can't be delivered.
    payments = spark.createDataFrame([(i, None if i == 2 else f"u{i}", math.nan if i == 3 else i * 1.5) for i in (1, 1, 2, 3, 4)],
                                     "tx_id long, user_id string, amount double").selectExpr("*", "'2026-01-01 00:00:00' timestamp", "'m' merchant", "NULL location")
    batches = [[(12, 1, _at(2), 0.9), (11, 1, _at(2), 0.8), (10, 2, _at(3), 0.5), (13, None, _at(3), 0.9), (14, 3, _at(4), None)],
               [(15, 1, _at(5), 0.99), (16, 2, _at(6), 0.7), (17, 9, _at(6), 0.9), (18, 3, _at(7), math.nan), (19, 3, _at(8), 1.0)]]
    source, out, checkpoint = f"{scratch}/alerts", f"{scratch}/out", f"{scratch}/checkpoint"

    def run():
        stream = spark.readStream.schema(ALERTS).option("maxFilesPerTrigger", "1").parquet(source)
        delivery.deliver_alerts(stream, payments, out, checkpoint).awaitTermination()

    publish = delivery.publish_batch

    def publish_and_fail(*batch):
        publish(*batch)
        raise RuntimeError("stopped after publishing")

    for rows in batches:
        spark.createDataFrame(rows, ALERTS).coalesce(1).write.mode("append").parquet(source)
        monkeypatch.setattr(delivery, "publish_batch", publish_and_fail)
        with pytest.raises(Exception, match="stopped after publishing"):
            run()
        monkeypatch.setattr(delivery, "publish_batch", publish)
        run()
    got = decode_alerts(delivery.delivered_messages(spark, out), keep=["tx_id", "alert_id"]).collect()
    assert sorted((r.tx_id, r.alert_id, r.user_id, r.amount, r.fraud_probability, r.is_fraud) for r in got) == [
        (1, 11, "u1", 1.5, 0.8, 1), (2, 16, None, 3.0, 0.7, 1), (3, 19, "u3", None, 1.0, 1)]
    aside = read_batch_outputs(spark, f"{out}/set_aside").collect()
    assert sorted(r.alert_id for r in aside) == [10, 13, 14, 17, 18]


def test_unfinished_batches_are_not_read(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/batch_id=0")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/batch_id=1")
    assert read_batch_outputs(spark, scratch).count() == 3


def test_monitor_counts_only_messages_after_the_subscription(spark, scratch):
    message = lambda part, offset, minutes, text: (part, offset, _at(minutes), None if text is None else bytearray(text.encode()))
    full = '{"timestamp": "2026-01-01 00:00:00", "user_id": "u", "amount": 1.0, "merchant": "m", "location": "l"}'
    parts = [[message(0, 0, 0, full), message(0, 1, 1, full)],
             [message(0, 2, 1, full), message(0, 3, 59, '{"user_id": "u"}'), message(1, 0, 60, None)],
             [message(0, 4, 61, full), message(1, 1, 62, "nope")]]
    for rows in parts:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_new_messages(spark, f"{scratch}/topic", f"{scratch}/positions")
        monitor_transaction_topic(stream, f"{scratch}/figures", f"{scratch}/checkpoint").awaitTermination()
    got = read_latest_rows(spark, f"{scratch}/figures", ["kafka_partition", "hour_start"]).selectExpr(
        "kafka_partition", "hour(hour_start)", "messages", "malformed", "incomplete", "late", "max_delay_seconds").collect()
    assert sorted(map(tuple, got)) == [(0, 0, 2, 0, 1, 0, 60), (0, 1, 1, 0, 0, 1, 3660), (1, 1, 2, 2, 0, 0, None)]
