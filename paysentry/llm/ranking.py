"""Running totals in a given order, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import stored
from paysentry.operators.ordering import BUCKET, KEY, keyed_running_totals


def with_running_totals(rows: DataFrame, group: str | None, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``rows`` with a column for each of ``totals``: the sum of the named column over
    the rows of ``group`` (all rows if None) up to this one, in ascending ``order``.

    Rows are dealt out in ranges of this order, and each range adds what earlier ones
    sum up to, so no task gets more than its range of a large group. Rows that are equal
    in ``order`` follow one another as they are stored. Groups must not be NULL.
    """
    keys = [group, *order] if group else order
    placed = rows.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*keys, "place")
    placed = stored(placed.select("*", F.lit("all").alias(KEY) if group is None else F.col(group).alias(KEY),
                                  F.spark_partition_id().cast("long").alias(BUCKET)), "ordered_rows")
    placed = placed.withColumn("place", F.struct(*order, "place"))
    summed = keyed_running_totals(placed.repartition(KEY, BUCKET), "place", list(totals.values()), prefix="_sum_")
    return summed.select(*rows.columns, *[F.col(f"_sum_{column}").alias(name) for name, column in totals.items()])
