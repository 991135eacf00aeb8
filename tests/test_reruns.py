"""Jobs that run again or share a table, and hot users with far-off times."""

from __future__ import annotations

import datetime

import pytest

from paysentry.operators.alerts import transaction_verdicts
from paysentry.operators.features import trailing_features
from paysentry.operators.ordering import BUCKET, attach_bucket_widths, bucket_of
from paysentry.operators.quality import clean_transactions
from paysentry.sources.schemas import MESSAGE_SCHEMA
from paysentry.sources.tables import read_message_stream, read_replaced, replace_table
from paysentry.streaming import archive as SA
from pyspark.sql import functions as F

NOW = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def _messages(spark, first, last):
    payload = b'{"timestamp": "2026-01-01 00:00:00", "user_id": "A", "amount": 1.0, "merchant": "m", "location": "l"}'
    return spark.createDataFrame([(0, i, NOW, bytearray(payload)) for i in range(first, last)], MESSAGE_SCHEMA)


def _stream(spark, source, out, checkpoint):
    SA.archive_transaction_stream(read_message_stream(spark, source), out, checkpoint).awaitTermination()


def _offsets(spark, out):
    return sorted(r.kafka_offset for r in SA.read_message_archive(spark, out).collect())


def test_backfill_after_stream_adds_only_new_messages(spark, scratch):
    _messages(spark, 0, 3).write.parquet(f"{scratch}/source")
    _stream(spark, f"{scratch}/source", f"{scratch}/archive", f"{scratch}/state")
    for _ in range(2):
        SA.backfill_archive(spark, _messages(spark, 0, 5), f"{scratch}/archive")
        assert _offsets(spark, f"{scratch}/archive") == [0, 1, 2, 3, 4]


def test_stream_after_backfill_adds_only_new_messages(spark, scratch):
    SA.backfill_archive(spark, _messages(spark, 0, 5), f"{scratch}/archive")
    _messages(spark, 3, 7).write.parquet(f"{scratch}/source")
    _stream(spark, f"{scratch}/source", f"{scratch}/archive", f"{scratch}/state")
    assert _offsets(spark, f"{scratch}/archive") == [0, 1, 2, 3, 4, 5, 6]


def test_replacing_a_table_leaves_only_the_new_rows(spark, scratch):
    for rows in (3, 2):
        replace_table(spark.range(rows), f"{scratch}/table")
        assert read_replaced(spark, f"{scratch}/table").count() == rows


def _payments(spark):
    start = datetime.datetime(2026, 1, 1)
    times = [str(start + datetime.timedelta(minutes=i)) for i in range(300)] + ["1969-12-31 23:00:00", "9999-01-01 00:00:00", None]
    return spark.createDataFrame([(i, t, "hot", 5.0, "m", "l", NOW) for i, t in enumerate(times)],
                                 "tx_id long, timestamp string, user_id string, amount double, merchant string, location string, received_at timestamp")


def test_split_users_keep_their_features_with_far_off_times(spark):
    read = lambda limit: sorted(map(tuple, trailing_features(_payments(spark), rows_per_bucket=limit)
                                    .select("tx_id", "user_tx_count_1h", "user_avg_amount_30d").collect()))
    assert read(20) == read(10_000)


def test_far_off_times_do_not_crowd_a_bucket(spark):
    rows = _payments(spark).select("user_id", "tx_id", F.unix_timestamp(F.try_to_timestamp("timestamp")).alias("at"))
    split = attach_bucket_widths(rows, "user_id", "at", 20).withColumn(BUCKET, bucket_of(F.col("at"), F.col("tx_id")))
    assert split.groupBy(BUCKET).count().agg(F.max("count")).first()[0] <= 40


@pytest.mark.parametrize("user", ["", " ", "\t", "\n", "\u00a0", " \u2003\t"])
def test_blank_users_are_rejected(spark, user):
    row = spark.createDataFrame([(1, "2026-01-01 00:00:00", user, 5.0, NOW)],
                                "tx_id long, timestamp string, user_id string, amount double, received_at timestamp")
    assert clean_transactions(row).first().reject_reason == "missing_user"


def test_verdicts_show_the_models_probability(spark):
    scored = spark.createDataFrame([(1, "A", 9.0, 0.756), (2, "B", 9000.0, 0.25)],
                                   "tx_id long, user_id string, amount double, fraud_probability double")
    assert [tuple(r) for r in transaction_verdicts(scored).select("verdict", "risk_pct").collect()] == [("ALERT", 75.6), ("CLEAN", 25.0)]
