"""Delivers one message for each alerted transaction, however often it was alerted.

Which transactions have been alerted is state, looked up by transaction alone. Messages
are written once for each batch and become visible together, so a batch that failed
after it published runs again without a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from paysentry.operators.ordering import BROADCAST_KEY_LIMIT
from paysentry.session import ship_library_code
from paysentry.sources.messages import encode_alerts
from paysentry.sources.tables import read_batch_outputs, write_batch_output
from paysentry.streaming.archive import start_stateful, start_writer

#: Keys that alerts without a usable transaction id or probability are spread over.
SPREAD = 1000
# Pandas can't keep NULL and NaN apart, nor whole numbers beside NULL, so those travel as text.
CARRIED = "alert_id bigint, published bigint, tx_text string, probability_text string, usable boolean"


class FirstAlerts(StatefulProcessor):
    """Lets the first usable alert of each transaction through, and all unusable ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerted = handle.getValueState("alerted", "alert_id bigint")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        found = pd.concat(list(rows)).sort_values(["published", "alert_id"])
        if key[0]:
            if self.alerted.exists():
                return
            found = found.head(1)
            self.alerted.update((int(found["alert_id"].iloc[0]),))
        yield found[[column.split()[0] for column in CARRIED.split(", ")]]

    def close(self) -> None:
        pass


def deliver_alerts(alerts: DataFrame, payments: DataFrame, sink: str, checkpoint: str, threshold: float = 0.5,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish a complete alert message for every transaction in a stream of ``alerts``
    (``alert_id``, ``tx_id``, ``published_at``, ``fraud_probability``).

    The first alert counts whose probability is over ``threshold``; files must come in
    order of publication. Its transaction is taken from ``payments``, of which only the
    batch's range of ids is read. Messages go to ``sink/messages``; alerts without a
    transaction or a sufficient probability go to ``sink/set_aside``.
    """
    ship_library_code()
    probability = F.col("fraud_probability")
    usable = F.coalesce(F.col("tx_id").isNotNull() & ~F.isnan(probability) & (probability > threshold), F.lit(False))
    keyed = alerts.select("alert_id", F.unix_micros("published_at").alias("published"), F.col("tx_id").cast("string").alias("tx_text"),
                          probability.cast("string").alias("probability_text"), usable.alias("usable"),
                          F.when(usable, F.col("tx_id")).otherwise(F.pmod("alert_id", F.lit(SPREAD))).alias("subject"))
    first = keyed.groupBy("usable", "subject").transformWithStateInPandas(FirstAlerts(), CARRIED, "Update", "None")
    first = first.select("alert_id", F.col("tx_text").cast("long").alias("tx_id"), F.col("probability_text").cast("double").alias("fraud_probability"), "usable")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, payments, sink, batch_id)

    return start_stateful(start_writer(first, checkpoint, trigger).outputMode("update").foreachBatch(write), alerts.sparkSession)


def publish_batch(first: DataFrame, payments: DataFrame, sink: str, batch_id: int) -> None:
    """Write the messages of one batch of first alerts and set the others aside. A batch
    that was written before changes nothing."""
    first = first.persist()
    wanted = first.where("usable")
    lowest, highest, alerts = wanted.agg(F.min("tx_id"), F.max("tx_id"), F.count("*")).first()
    wanted = F.broadcast(wanted) if alerts <= BROADCAST_KEY_LIMIT else wanted
    found = payments.where(F.col("tx_id").between(lowest, highest)).join(wanted, "tx_id").dropDuplicates(["tx_id"])
    messages = encode_alerts(found.withColumn("is_fraud", F.lit(1)), ["tx_id", "alert_id"])
    write_batch_output(messages, f"{sink}/messages/batch_id={batch_id}")
    delivered = read_batch_outputs(first.sparkSession, f"{sink}/messages").where(F.col("batch_id") == batch_id).select("alert_id")
    write_batch_output(first.drop("usable").join(delivered, "alert_id", "left_anti"), f"{sink}/set_aside/batch_id={batch_id}")
    first.unpersist()


def delivered_messages(spark: SparkSession, sink: str) -> DataFrame:
    """``tx_id``, ``alert_id`` and ``value`` of all messages of complete batches."""
    return read_batch_outputs(spark, f"{sink}/messages").drop("batch_id")
