"""Streaming jobs over files written by the test, one file per micro-batch,
with a stop and restart in between."""

from __future__ import annotations

import datetime
import json
import time

import numpy as np
import pandas as pd
from paysentry.operators.features import trailing_features
from paysentry.sources.schemas import MESSAGE_SCHEMA
from paysentry.sources.tables import read_message_stream
from paysentry.streaming import archive as SA
from paysentry.streaming import monitoring as SM

TRIGGER = {"processingTime": "300 milliseconds"}


def _drain(query):
    query.processAllAvailable()
    for _ in range(100):
        progress = query.recentProgress
        last = max((p["batchId"] for p in progress if p["numInputRows"] > 0), default=-1)
        if any(p["batchId"] > last and p["numInputRows"] == 0 for p in progress):
            break
        time.sleep(0.2)
    query.stop()


def _write_batch(spark, folder, start, payloads, day="2026-01-01"):
    """Append made-up messages (partition 0, consecutive offsets) as one file that
    arrives on ``day``."""
    base = datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc)
    rows = [(0, start + i, base + datetime.timedelta(seconds=start + i), bytearray(json.dumps(p).encode()))
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _tx(ts, user, amount):
    return {"timestamp": ts, "user_id": user, "amount": amount, "merchant": "m", "location": "l"}


def test_archive_resumes_without_loss_or_repeat(spark, scratch):
    source, out, ck = f"{scratch}/src", f"{scratch}/archive", f"{scratch}/ck"
    _write_batch(spark, source, 0, [_tx("2026-01-01 00:00:00", "A", 1.0)] * 3)
    SA.archive_transaction_stream(read_message_stream(spark, source), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == 3
    _write_batch(spark, source, 3, [_tx("2026-01-01 00:00:01", "B", 2.0)] * 2)
    SA.archive_transaction_stream(read_message_stream(spark, source), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == 5
    SA.archive_transaction_stream(read_message_stream(spark, source), out, ck).awaitTermination()
    keys = spark.read.parquet(out).select("kafka_partition", "kafka_offset")
    assert keys.count() == 5 and keys.distinct().count() == 5


def test_payment_archive_leaves_out_retries(spark, scratch):
    source, out, ck = f"{scratch}/src", f"{scratch}/payments", f"{scratch}/ck"
    # Made-up payments: sent again in the same batch and after a restart; equal but separate; without an id.
    a, b = _tx("2026-01-01 00:00:00", "A", 1.0), _tx("2026-01-01 00:00:00", "A", 1.0)
    first = [{"message_id": 7, **a}, {"message_id": 7, **a, "amount": 2.0}, {"message_id": 8, **b}, a, {"message_id": "9", **a}]
    for start, batch in ((0, first), (5, [{"message_id": 7, **a, "amount": 3.0}, {"message_id": 10, **b}, a])):
        _write_batch(spark, source, start, batch)
        SA.archive_payment_stream(read_message_stream(spark, source), out, ck).awaitTermination()
    got = spark.read.parquet(out).select("kafka_offset", "message_id", "amount").orderBy("kafka_offset").collect()
    assert [tuple(r) for r in got] == [(0, 7, 1.0), (2, 8, 1.0), (3, None, 1.0), (4, None, 1.0), (6, 10, 1.0), (7, None, 1.0)]
    again = spark.read.parquet(out)
    SA.merge_payments(spark.createDataFrame(again.collect(), again.schema), out)
    assert spark.read.parquet(out).count() == 6


def test_running_totals_and_latest_kpis(spark, scratch):
    source = f"{scratch}/alerts"
    # Sixty made-up alerts with amounts 1 to 60 in arrival order.
    alerts = [{"timestamp": "2026-06-01 00:00:00", "user_id": "u", "amount": float(i), "merchant": "m",
               "location": "l", "fraud_probability": 0.962, "is_fraud": 1} for i in range(1, 61)]
    _write_batch(spark, source, 0, alerts[:30])
    _write_batch(spark, source, 30, alerts[30:])
    for start, kind, want in ((SM.alert_running_totals, None, (60, 1830.0)),
                              (SM.monitor_alert_kpis, "kpis", (50, 1775.0))):
        out, ck = f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}_ck"
        q = start(read_message_stream(spark, source, options={"maxFilesPerTrigger": "1"}), out, ck)
        q.awaitTermination()
        row = SM.read_kpis(spark, out, kind=kind).first()
        assert (row.alert_count, row.total_amount) == want
        assert row.max_probability_text == "96.20%"


def test_no_alerts_gives_zero_kpis(spark, scratch):
    row = SM.read_kpis(spark, f"{scratch}/nothing").first()
    assert (row.alert_count, row.total_amount, row.max_probability_pct) == (0, 0.0, 0.0)
    assert (row.total_amount_text, row.max_probability_text) == ("$0.00", "0.00%")
