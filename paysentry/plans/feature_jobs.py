"""Feature jobs over the transaction archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators.labels import labelled_features
from paysentry.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from paysentry.session import work_folder
from paysentry.sources.tables import read_history, read_replaced, replace_table, table_path

log = logging.getLogger(__name__)

#: Session setting that overrides the target rows per (user, time bucket).
ROWS_PER_BUCKET_CONF = "paysentry.rowsPerBucket"


def rows_per_bucket(spark: SparkSession) -> int:
    """The session's target rows per (user, time bucket) partition."""
    return int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction archive, replays included."""
    return read_history(spark, table_path(data_dir, "payments"))


def labelled_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table as a lazy DataFrame (not written)."""
    return labelled_features(archive(spark, data_dir), rows_per_bucket=rows_per_bucket(spark))


def build_labelled_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the labelled feature table from the whole archive.

    Replaces the table at ``out_path`` (default: a new folder under the
    checkpoint root) with all columns, logs a ten-row preview and returns the
    written table.
    """
    out_path = out_path or work_folder(spark, "labelled_features")
    replace_table(labelled_feature_frame(spark, data_dir), out_path)
    written = read_replaced(spark, out_path)
    for row in written.orderBy("tx_id").limit(10).collect():
        log.info("feature preview: %s", row.asDict())
    return written
