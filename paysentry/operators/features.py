"""Per-user trailing features over the transaction archive.

Frames follow one definition throughout: the rows of the same ``user_id``
(exact text; NULL is one user) whose event second lies in
``[t - seconds, t]``, both ends inclusive, so same-second rows are each other's
peers; a user's rows without a parsed time form one frame of their own. NaN and
infinite amounts count as missing.

All frame aggregates are computed from running totals of integers (see
:mod:`paysentry.operators.ordering`), which keeps them exact, linear in the
number of rows and safe against users that hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysentry.functions import amount_cents, rounded_mean, strict_event_time
from paysentry.operators.ordering import (
    BROADCAST_KEY_LIMIT,
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    KEY,
    SALTS,
    WIDTH,
    attach_bucket_widths,
    bucket_of,
    key_sizes,
    keyed_running_totals,
    next_in_order,
    previous_in_order,
    spread_by_bucket,
    surrogate_key,
)
from paysentry.session import ship_library_code

HOUR_SECONDS = 3600
THIRTY_DAYS_SECONDS = 2_592_000
#: The kind of event that brings what other buckets add to a bucket. Rows are of kind 0, expiries above.
CARRIED = -1


def with_event_time(df: DataFrame, text: str = "timestamp", out: str = "tx_timestamp",
                    second: str | None = None) -> DataFrame:
    """Add the strictly parsed event time (UTC) and, optionally, its epoch second."""
    df = df.withColumn(out, strict_event_time(text))
    if second:
        df = df.withColumn(second, F.unix_seconds(F.col(out)))
    return df


def dedupe_transactions(df: DataFrame) -> DataFrame:
    """One row per ``tx_id``. Replays are exact copies of earlier rows, so
    removing whole-row duplicates keeps exactly one row per id; a pure hash
    aggregation with map-side combining does it."""
    return df.distinct()


def _timeline(archive: DataFrame, key_col: str, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Archive rows with event time, epoch second, surrogate key and bucket
    widths attached, and their number."""
    base = with_event_time(archive).select(
        "*", F.unix_seconds(F.col("tx_timestamp")).alias("_sec"), surrogate_key(key_col).alias(KEY))
    n_rows, n_heavy = key_sizes(base, KEY, rows_per_bucket)
    return attach_bucket_widths(base, KEY, "_sec", rows_per_bucket, n_heavy=n_heavy), n_rows


def frame_totals(archive: DataFrame, frames: dict[str, int], key_col: str = "user_id",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Deduplicate the archive and give every row, for each named frame of
    ``seconds``, the count ``_n_<name>`` and cent sum ``_s_<name>`` of the
    non-missing amounts in that frame, and ``_previous``, the second of the user's
    previous timed row in order of (event time, tx_id).

    One shuffle, on (user, time bucket), brings together what a frame needs, copies of a
    row included. Most users have one bucket, whose frames are differences of running
    totals. A user who is split into several also sends, per frame, an expiry event to the
    bucket in which a row leaves the frame, and gets what earlier buckets hold as one more
    event per bucket. Those come from the rows of split users alone, so they stay few
    however many users there are.
    """
    cols = archive.columns
    base, n_rows = _timeline(archive, key_col, rows_per_bucket)
    base = base.withColumn("_c", amount_cents("amount")).withColumn("_split", F.col(WIDTH).isNotNull())
    data = F.struct(*cols, "tx_timestamp", F.lit(0).alias("_kind"), F.col("_sec").alias("_at"), "_c")
    blank = [F.lit(None).cast(archive.schema[c].dataType).alias(c) if c != "tx_id" else F.col(c) for c in cols]
    expiring = F.col("_split") & F.col("_sec").isNotNull() & F.col("_c").isNotNull()
    expiries = [F.struct(
        *blank, F.lit(None).cast("timestamp").alias("tx_timestamp"), F.lit(i).alias("_kind"),
        (F.col("_sec") + F.lit(seconds + 1)).alias("_at"), (-F.col("_c")).alias("_c"))
        for i, seconds in enumerate(frames.values(), start=1)]
    events = base.select(KEY, WIDTH, SALTS, "_split", F.inline(F.when(expiring, F.array(data, *expiries)).otherwise(F.array(data))))
    events = events.withColumn(BUCKET, bucket_of(F.col("_at"), F.col("tx_id"))).drop(WIDTH, SALTS)
    carried = _earlier_buckets(events.where("_split").distinct(), frames).withColumn("_kind", F.lit(CARRIED))
    events = spread_by_bucket(events.unionByName(carried, allowMissingColumns=True), n_rows)
    kept = [*cols, "tx_timestamp", KEY, BUCKET]
    added = ["_previous", *[f"_{what}_{name}" for name in frames for what in "ns"]]
    schema = StructType([StructField(c, events.schema[c].dataType) for c in kept] + [StructField(c, LongType()) for c in added])
    ship_library_code()
    return events.mapInArrow(partial(_totals_of_task, frames=frames, kept=kept), schema)


def _earlier_buckets(events: DataFrame, frames: dict[str, int]) -> DataFrame:
    """For each bucket of users who have several, what their other buckets add to its
    frames: earlier ones to a timed bucket, all others without times to one without."""
    kind, amount, timed = F.col("_kind"), F.col("_c"), F.col(BUCKET) >= 0
    sums = {}
    for i, name in enumerate(frames, start=1):
        counted = F.when(kind == 0, amount.isNotNull().cast("long")).when(kind == i, F.lit(-1)).otherwise(F.lit(0))
        sums |= {f"_n_{name}": F.sum(counted), f"_s_{name}": F.coalesce(F.sum(F.when(kind.isin(0, i), amount)), F.lit(0))}
    totals = events.groupBy(KEY, BUCKET).agg(
        F.max(F.when(timed & (kind == 0), F.col("_at"))).alias("_last"),
        *[total.alias(f"_own{name}") for name, total in sums.items()])
    same = Window.partitionBy(KEY, timed)
    before = same.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    others = totals.select(KEY, BUCKET, F.count("*").over(Window.partitionBy(KEY)).alias("_buckets"), F.max("_last").over(before).alias("_carried"), *[
        F.when(timed, F.sum(f"_own{name}").over(before)).otherwise(F.sum(f"_own{name}").over(same) - F.col(f"_own{name}"))
        .alias(f"_other{name}") for name in sums])
    return others.where("_buckets > 1").drop("_buckets")


def _totals_of_task(batches: Iterator[pa.RecordBatch], frames: dict[str, int], kept: list[str]) -> Iterator[pa.RecordBatch]:
    """The distinct rows among a task's events, which hold whole buckets, with their frame totals."""
    batches = list(batches)
    if not batches:
        return
    table = _distinct(pa.Table.from_batches(batches)).combine_chunks()
    numbers = lambda name, missing=0: pc.fill_null(table[name], missing).to_numpy()
    key = pc.dictionary_encode(table[KEY]).combine_chunks().indices.to_numpy().astype("int64")
    buckets, bucket = np.unique(numbers(BUCKET), return_inverse=True)
    group = np.unique(key * len(buckets) + bucket, return_inverse=True)[1]

    # Groups lie one after another on a line, further apart than any frame is long.
    at = numbers("_at", table["_at"].combine_chunks().drop_null()[0].as_py() if table["_at"].null_count < len(table) else 0)
    at = at - at.min()
    start = group * (at.max() + max(frames.values()) + 1)
    place = start + at
    order = np.argsort(place, kind="stable")
    line, kind = place[order], numbers("_kind")
    rows = np.flatnonzero(kind == 0)
    end = np.searchsorted(line, place[rows], side="right")
    split, cents, counted = numbers("_split", False), numbers("_c"), pc.is_valid(table["_c"]).to_numpy()
    found = table.take(pa.array(rows)) if len(rows) < len(table) else table
    # Each row's place among the events that carry something over to its bucket, if there is one.
    carrying = np.flatnonzero(kind == CARRIED)
    carrier = np.full(group.max() + 1, -1)
    carrier[group[carrying]] = carrying
    carrier = pa.array(carrier[group[rows]], mask=carrier[group[rows]] < 0)
    previous = _previous_second(found, place[rows], group[rows], table["_carried"].take(carrier))
    out = found.select(kept).append_column("_previous", previous)
    for i, (name, seconds) in enumerate(frames.items(), start=1):
        # Expiry events end the frames of split users.
        first = np.searchsorted(line, np.where(split, start, place - seconds)[rows], side="left")
        own = np.where(kind == 0, 1, np.where(kind == i, -1, 0))
        for column, weights in ((f"_n_{name}", own * counted), (f"_s_{name}", np.where(own != 0, cents, 0))):
            total = np.concatenate([[0], np.cumsum(weights[order])])
            other = pc.fill_null(table[f"_other{column}"].take(carrier), 0).to_numpy()
            out = out.append_column(column, pa.array(total[end] - total[first] + other))
    yield from out.to_batches(max_chunksize=10_000)


def _distinct(table: pa.Table) -> pa.Table:
    """``table`` without copies of rows, which are told apart as in Spark: NULL equals
    NULL, NaN equals NaN and 0.0 equals -0.0. Only rows that share a ``tx_id`` are compared."""
    ids = pc.dictionary_encode(table["tx_id"].combine_chunks(), null_encoding="encode").indices.to_numpy()
    shared = np.flatnonzero(np.bincount(ids)[ids] > 1)
    if not len(shared):
        return table
    alike = table.take(pa.array(shared))
    for i, field in enumerate(alike.schema):
        if pa.types.is_floating(field.type):
            value = alike[i]
            plain = pc.if_else(pc.is_nan(value), pa.scalar(float("nan"), field.type), pc.add(value, pa.scalar(0.0, field.type)))
            alike = alike.set_column(i, field, plain)
    first = alike.append_column("_row", pa.array(shared)).group_by(alike.column_names, use_threads=False).aggregate([("_row", "min")])
    keep = np.ones(len(table), dtype=bool)
    keep[shared] = False
    keep[first["_row_min"].to_numpy()] = True
    return table if keep.all() else table.filter(pa.array(keep))


def _previous_second(rows: pa.Table, place: np.ndarray, group: np.ndarray, carried: pa.ChunkedArray) -> pa.Array:
    """For each timed row, the second of the one before it in its group, or else the one
    ``carried`` over from earlier buckets."""
    order = np.lexsort((pc.rank(rows["tx_id"], null_placement="at_start").to_numpy(), place))
    follows = np.zeros(len(order), dtype=bool)
    follows[order[1:]] = group[order[1:]] == group[order[:-1]]
    before = np.zeros(len(order), dtype="int64")
    before[order[1:]] = order[:-1]
    previous = pc.if_else(pa.array(follows), rows["_at"].take(pa.array(before)), carried)
    return pc.if_else(pc.is_valid(rows["_at"]), previous, pa.scalar(None, pa.int64()))


def trailing_features(archive: DataFrame, key_col: str = "user_id",
                      count_seconds: int = HOUR_SECONDS, avg_seconds: int = THIRTY_DAYS_SECONDS,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Deduplicate the archive and add the two trailing features.

    * ``tx_timestamp``: the strictly parsed event time.
    * ``user_tx_count_1h``: non-missing amounts in the ``count_seconds`` frame.
    * ``user_avg_amount_30d``: mean of non-missing amounts in the
      ``avg_seconds`` frame, in cents rounded half away from zero; NULL if none.
    """
    totals = frame_totals(archive, {"count": count_seconds, "avg": avg_seconds}, key_col, rows_per_bucket)
    return totals.select(
        *archive.columns, "tx_timestamp",
        F.col("_n_count").alias("user_tx_count_1h"),
        rounded_mean(F.col("_s_avg"), F.col("_n_avg")).alias("user_avg_amount_30d"))


def trailing_count(archive: DataFrame, key_col: str = "user_id", seconds: int = HOUR_SECONDS,
                   out: str = "user_tx_count_1h",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct rows with ``out``: the user's non-missing amounts in the
    trailing ``seconds`` frame."""
    totals = frame_totals(archive, {"f": seconds}, key_col, rows_per_bucket)
    return totals.select(*archive.columns, "tx_timestamp", F.col("_n_f").alias(out))


def trailing_average(archive: DataFrame, key_col: str = "user_id", seconds: int = THIRTY_DAYS_SECONDS,
                     out: str = "user_avg_amount_30d",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct rows with ``out``: the mean non-missing amount in the trailing
    ``seconds`` frame, in cents rounded half away from zero; NULL if none."""
    totals = frame_totals(archive, {"f": seconds}, key_col, rows_per_bucket)
    return totals.select(*archive.columns, "tx_timestamp",
                         rounded_mean(F.col("_s_f"), F.col("_n_f")).alias(out))


def _deduped_timeline(archive: DataFrame, key_col: str, rows_per_bucket: int) -> DataFrame:
    """Distinct archive rows with time, second, key and bucket, partitioned by
    (key, bucket)."""
    base, n_rows = _timeline(archive, key_col, rows_per_bucket)
    rows = base.withColumn(BUCKET, bucket_of(F.col("_sec"), F.col("tx_id"))).drop(WIDTH, SALTS)
    return spread_by_bucket(rows, n_rows).distinct()


def trailing_distinct_count(archive: DataFrame, value_col: str, out: str,
                            key_col: str = "user_id", seconds: int = THIRTY_DAYS_SECONDS,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct non-NULL ``value_col`` values (exact text) in each row's trailing
    frame, the row itself included; 0 if the frame has none.

    A value counts at second t iff it occurs in [t - seconds, t]. Each distinct
    (user, value, second) occurrence adds 1 and removes it at
    ``min(s + seconds + 1, next occurrence)``, so the covered stretches of one
    value never overlap and a running total counts distinct values. Rows
    without a time take the distinct count over their user's untimed rows.
    """
    rows, n_rows = _timeline(archive, key_col, rows_per_bucket)
    rows = rows.withColumn(BUCKET, bucket_of(F.col("_sec"), F.col("tx_id")))
    occurrences = (rows.where(F.col("_sec").isNotNull() & F.col(value_col).isNotNull())
                   .select(KEY, WIDTH, SALTS, BUCKET, F.col(value_col).alias("_v"), "_sec"))
    occurrences = spread_by_bucket(occurrences, n_rows).distinct()
    nxt = next_in_order(occurrences, [KEY, "_v"], "_sec", out="_next")
    end = F.least(F.col("_sec") + F.lit(seconds + 1), F.coalesce(F.col("_next"), F.col("_sec") + F.lit(seconds + 1)))
    data = rows.select(KEY, WIDTH, SALTS, F.col("_sec").alias("_at"), F.lit(0).cast("long").alias("_w"),
                       "tx_id", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_v"), key_col)
    marks = [F.lit(None).cast("long").alias("tx_id"), F.lit(None).cast("string").alias(key_col)]
    starts = nxt.select(KEY, WIDTH, SALTS, F.col("_sec").alias("_at"), F.lit(1).cast("long").alias("_w"),
                        F.lit(1).alias("_kind"), F.col("_v"), *marks)
    ends = nxt.select(KEY, WIDTH, SALTS, end.alias("_at"), F.lit(-1).cast("long").alias("_w"),
                      F.lit(2).alias("_kind"), F.col("_v"), *marks)
    events = (data.unionByName(starts).unionByName(ends)
              .withColumn(BUCKET, bucket_of(F.col("_at"), F.col("tx_id")))
              .drop(WIDTH, SALTS))
    events = spread_by_bucket(events, n_rows).distinct()
    counted = keyed_running_totals(events, "_at", ["_w"]).where(F.col("_kind") == 0)
    # Untimed rows share one frame per user: a one-row-per-user distinct count.
    untimed_counts = (rows.where(F.col("_sec").isNull())
                      .groupBy(KEY).agg(F.count_distinct(F.col(value_col)).alias("_untimed")))
    value = F.when(F.col(BUCKET) >= 0, F.col("_cum__w")).otherwise(F.coalesce(F.col("_untimed"), F.lit(0)))
    if untimed_counts.count() <= BROADCAST_KEY_LIMIT:
        # Small enough to broadcast: one pass over the counted rows.
        return counted.join(F.broadcast(untimed_counts), on=KEY, how="left").select(
            "tx_id", KEY, BUCKET, key_col, value.cast("long").alias(out))
    # Otherwise only the untimed rows (about 1% of the archive) are joined, so
    # a hot user's timed rows never meet a shuffle join on the user alone.
    timed = counted.where(F.col(BUCKET) >= 0).select(
        "tx_id", KEY, BUCKET, key_col, F.col("_cum__w").alias(out))
    untimed = counted.where(F.col(BUCKET) < 0).join(untimed_counts, on=KEY, how="left").select(
        "tx_id", KEY, BUCKET, key_col, value.cast("long").alias(out))
    return timed.unionByName(untimed)


def previous_transaction(archive: DataFrame, values: list[str], key_col: str = "user_id",
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Distinct rows with ``_prev``: the user's previous timed row in order of
    (event time, tx_id), as a struct of ``_sec``, ``tx_id`` and ``values``."""
    rows = _deduped_timeline(archive, key_col, rows_per_bucket)
    return previous_in_order(rows, ["_sec", "tx_id"], values, out="_prev")


def spend_velocity(archive: DataFrame, key_col: str = "user_id", seconds: int = HOUR_SECONDS,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per transaction: ``amount_sum_1h``, the finite amounts spent in the
    trailing frame (NULL if none), and ``seconds_since_last``, the gap in
    seconds to the user's previous timed transaction in (time, tx_id) order
    (NULL for the first and for untimed rows).

    Both come from one pass over the user's rows.
    """
    return frame_totals(archive, {"spend": seconds}, key_col, rows_per_bucket).select(
        "tx_id", key_col, F.when(F.col("_n_spend") > 0, F.col("_s_spend") / F.lit(100.0)).alias("amount_sum_1h"),
        (F.unix_seconds("tx_timestamp") - F.col("_previous")).alias("seconds_since_last"))


def merchant_diversity(archive: DataFrame, key_col: str = "user_id", seconds: int = THIRTY_DAYS_SECONDS,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per transaction: ``merchant_count_30d``, distinct merchants (exact text)
    the user paid in the trailing frame, the row included."""
    return trailing_distinct_count(archive, "merchant", "merchant_count_30d", key_col, seconds,
                                   rows_per_bucket).select("tx_id", key_col, "merchant_count_30d")


def geographic_variance(archive: DataFrame, key_col: str = "user_id", seconds: int = THIRTY_DAYS_SECONDS,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Locations are categories (city names or 'Online'), so geographic
    variance is measured as :func:`location_variance`."""
    return location_variance(archive, key_col, seconds, rows_per_bucket)


def location_variance(archive: DataFrame, key_col: str = "user_id", seconds: int = THIRTY_DAYS_SECONDS,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per transaction: ``location_count_30d``, distinct locations in the
    trailing frame, and ``location_changed``, whether the location differs
    from the user's previous timed transaction (NULL-aware: exactly one NULL
    counts as a change; false for the first row; NULL for untimed rows)."""
    counts = trailing_distinct_count(archive, "location", "location_count_30d", key_col, seconds,
                                     rows_per_bucket)
    prev = previous_transaction(archive, ["location"], key_col, rows_per_bucket)
    changed = (F.when(F.col(BUCKET) < 0, F.lit(None).cast("boolean"))
               .when(F.col("_prev").isNull(), F.lit(False))
               .otherwise(~F.col("location").eqNullSafe(F.col("_prev.location"))))
    prev = prev.select("tx_id", KEY, BUCKET, changed.alias("location_changed"))
    return counts.join(prev, on=["tx_id", KEY, BUCKET], how="inner").select(
        "tx_id", key_col, "location_count_30d", "location_changed")
