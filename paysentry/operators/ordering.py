"""Skew-safe ordered computations per key.

Trailing frames, running totals and "previous row" lookups are naturally
written as window functions partitioned by user. A plain
``Window.partitionBy(user)`` sends every row of a user to one task, and one hot
user may hold a third of all rows. The helpers here split each key's timeline
into **time buckets** and finish the computation in two levels:

1. Inside each (key, bucket) partition, an ordinary window computes the local
   running value.
2. A small table with one row per (key, bucket) carries what earlier buckets
   contribute (their totals, their last row); a window over that small table
   accumulates it, and a join on (key, bucket) adds it back.

Light keys keep a single bucket (no extra cost); only keys with more than
``rows_per_bucket`` rows get buckets narrow enough to hold about that many rows
each. Rows without an order value form their own buckets (salted for heavy
keys), which is how "a user's NULL-time rows share one frame" is kept exact
without putting them in one task.

Sliding frames are expressed as running totals of signed events: a row adds its
weight at its own second and an expiry event removes it one second after it
leaves the frame. A running total at a row then equals the frame aggregate, in
exact integer arithmetic and in time linear in the number of rows, however long
the frame is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target number of rows per (key, time bucket) partition for heavy keys.
DEFAULT_ROWS_PER_BUCKET = 100_000
#: How many rows of a table one task gets to order, about.
ROWS_PER_TASK = 250_000
#: The largest heavy-key table joined by broadcast; beyond it a shuffle join is
#: used (and adaptive execution splits skewed partitions).
BROADCAST_KEY_LIMIT = 200_000

KEY = "_key"
BUCKET = "_bucket"
WIDTH = "_width"
SALTS = "_salts"
#: The first second of year 0, before any time that can be parsed.
FIRST_SECOND = -62_167_219_200


def surrogate_key(col: Column | str) -> Column:
    """A never-NULL string that identifies a possibly NULL key exactly.

    NULL maps to ``"0"`` and a value ``v`` to ``"1" + v``, so the NULL key is one
    group and equi-joins need no null-safe comparison (which would defeat
    partitioning reuse).
    """
    c = F.col(col) if isinstance(col, str) else col
    # coalesce with a literal makes the column non-nullable to the optimizer.
    return F.coalesce(F.concat(F.lit("1"), c), F.lit("0"))


def key_sizes(df: DataFrame, key: str, rows_per_bucket: int) -> tuple[int, int]:
    """The number of rows, and that of keys with more than ``rows_per_bucket`` of them."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows, heavy = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(F.col("_n") > rows_per_bucket)).first()
    return rows, heavy


def heavy_keys(df: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Keys with more than ``rows_per_bucket`` rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_bucket).select(key)


def spread_by_bucket(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Partition ``df`` by (key, bucket). The number of partitions grows with ``rows``, the
    size of the table that ``df`` comes from, so that the memory of a task does not."""
    tasks = math.ceil(rows / rows_per_task)
    # Without a number, small partitions may be merged, but never to fewer than there are cores.
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(KEY, BUCKET)
    return df.repartition(tasks, KEY, BUCKET)


def bucket_widths(df: DataFrame, key: str, order: str, rows_per_bucket: int) -> DataFrame:
    """For each key of ``df``, the bucket width (in order units) and the number of
    salt buckets for rows without an order value.

    The width is the narrowest range that holds a tenth of the key's rows, in
    proportion to the rows wanted per bucket. Neither a few far-off times nor a
    burst can therefore crowd the key's rows into few buckets.
    """
    tenths = F.percentile_approx(order, [i / 10 for i in range(11)], F.lit(1000))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count(order).alias("_nt"), tenths.alias("_cuts"))
    spans = F.zip_with(F.slice("_cuts", 2, 10), F.slice("_cuts", 1, 10), lambda high, low: high - low + 1)
    r = F.lit(rows_per_bucket)
    width = F.greatest(F.lit(1), F.floor(F.array_min(spans) * 10 * r / F.greatest(F.col("_nt"), F.lit(1))))
    salts = F.greatest(F.lit(1), F.ceil((F.col("_n") - F.col("_nt")) / r))
    return stats.select(key, F.coalesce(width, F.lit(1)).cast("long").alias(WIDTH), salts.cast("long").alias(SALTS))


def attach_bucket_widths(df: DataFrame, key: str, order: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                         broadcast_limit: int = BROADCAST_KEY_LIMIT, n_heavy: int | None = None) -> DataFrame:
    """Add each row's key width and salt count (NULL for light keys).

    The heavy-key table is at most ``rows / rows_per_bucket`` rows. Its size is
    measured first, unless given as ``n_heavy``: empty means no join at all, up to ``broadcast_limit`` rows
    it is broadcast, and beyond that it is joined with a shuffle.
    """
    heavy = heavy_keys(df, key, rows_per_bucket)
    n_heavy = heavy.count() if n_heavy is None else n_heavy
    if n_heavy == 0:
        return df.withColumn(WIDTH, F.lit(None).cast("long")).withColumn(SALTS, F.lit(None).cast("long"))
    small = (lambda side: F.broadcast(side)) if n_heavy <= broadcast_limit else (lambda side: side)
    widths = bucket_widths(df.select(key, order).join(small(heavy), on=key), key, order, rows_per_bucket)
    return df.join(small(widths), on=key, how="left")


def bucket_of(order: Column, salt_source: Column) -> Column:
    """The time bucket of an order value under the row's key width.

    Light keys: 0 for every row with an order value. Heavy keys:
    ``floor(order / width)``, counted from the first second of year 0 so that no
    time has a negative bucket. Rows without an order value: negative buckets,
    salted by ``salt_source`` across the key's salt count.
    """
    salt = F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(salt_source), F.col(SALTS)))
    bucket = (F.when(order.isNull(), F.lit(-1) - salt)
              .when(F.col(WIDTH).isNull(), F.lit(0))
              .otherwise(F.floor((order - F.lit(FIRST_SECOND)) / F.col(WIDTH)))).cast("long")
    return F.coalesce(bucket, F.lit(0).cast("long"))


def keyed_running_totals(events: DataFrame, order: str, weights: list[str],
                         prefix: str = "_cum_") -> DataFrame:
    """For each event, the sum of every weight column over the events of its key
    whose ``order`` is at most its own (ties included).

    ``events`` must carry ``KEY`` and ``BUCKET`` and should already be
    partitioned by them (``repartition(KEY, BUCKET)``), so that both levels reuse
    one exchange. Events in negative buckets (no order value) instead receive
    the totals over all of their key's negative-bucket events.
    """
    b = F.col(BUCKET)
    inside = Window.partitionBy(KEY, BUCKET).orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = events.select("*", *[F.sum(w).over(inside).alias(f"_run_{w}") for w in weights])

    totals = events.groupBy(KEY, BUCKET).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(KEY)
    offsets = totals.select(KEY, BUCKET, *[
        F.when(b >= 0, F.coalesce(F.sum(F.when(b >= 0, F.col(f"_tot_{w}"))).over(earlier), F.lit(0)))
        .otherwise(F.sum(F.when(b < 0, F.col(f"_tot_{w}"))).over(whole)).alias(f"_off_{w}")
        for w in weights])

    # Every (key, bucket) of the events has an offsets row. A left join keeps
    # the optimizer from adding filters to the event side only, so both sides
    # stay the same plan and share one shuffle of the events.
    joined = local.join(offsets, on=[KEY, BUCKET], how="left")
    return joined.select(*events.columns, *[
        F.when(b >= 0, F.col(f"_off_{w}") + F.col(f"_run_{w}")).otherwise(F.col(f"_off_{w}"))
        .cast("long").alias(f"{prefix}{w}") for w in weights])


def previous_in_order(rows: DataFrame, order: list[str], values: list[str],
                      out: str = "_prev") -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``values`` from the previous row of
    the same key in ``order`` (NULL for a key's first row).

    Only rows in non-negative buckets take part; rows in negative buckets
    (no order value) get NULL. The local ``lag`` runs per (key, bucket); the
    first row of a bucket takes the last row of the key's nearest earlier
    bucket from a one-row-per-bucket table. Rows are masked rather than
    filtered, so every branch reads the same plan of ``rows`` and shares its
    shuffle.
    """
    rec = F.struct(*[F.col(c) for c in order + values])
    timed = F.col(BUCKET) >= 0
    w = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    local = rows.withColumn("_lag", F.lag(rec).over(w))
    last = rows.groupBy(KEY, BUCKET).agg(F.max(F.when(timed, rec)).alias("_last"))
    carry = last.select(KEY, BUCKET, F.lag("_last").over(Window.partitionBy(KEY).orderBy(BUCKET)).alias("_carry"))
    joined = local.join(carry, on=[KEY, BUCKET], how="left")
    return joined.select(*rows.columns, F.when(timed, F.coalesce("_lag", "_carry")).alias(out))


def next_in_order(rows: DataFrame, group: list[str], order: str, out: str = "_next") -> DataFrame:
    """Add ``out``: the next ``order`` value within ``group`` (a finer grouping
    than the key, e.g. key and merchant), NULL for the last. Rows must be in
    non-negative buckets and carry ``BUCKET``; ``group`` must include ``KEY``."""
    w = Window.partitionBy(*group, BUCKET).orderBy(order)
    local = rows.withColumn("_lead", F.lead(order).over(w))
    firsts = rows.groupBy(*group, BUCKET).agg(F.min(order).alias("_first"))
    carry = firsts.select(*group, BUCKET, F.lead("_first").over(
        Window.partitionBy(*group).orderBy(BUCKET)).alias("_carry"))
    joined = local.join(carry, on=[*group, BUCKET], how="inner")
    return joined.select(*rows.columns, F.coalesce("_lead", "_carry").alias(out))


def with_quantile_bucket(df: DataFrame, col: str, n_buckets: int, out: str, descending: bool = False,
                         relative_error: float = 1e-4) -> DataFrame:
    """Add ``out``: an order-preserving bucket number in ``[0, n_buckets)`` for
    ``col``.

    Boundaries are approximate quantiles (at most ``n_buckets + 1`` numbers on
    the driver, a bounded amount), so buckets hold similar row counts whatever
    the value distribution; equal values always share a bucket. The lookup is
    MLlib's ``Bucketizer`` (a binary search on the executors). With
    ``descending`` the largest values get bucket 0.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(col, probs, relative_error))) if probs else []
    splits = [float("-inf")] + [c for c in cuts if c not in (float("-inf"), float("inf"))] + [float("inf")]
    tmp = f"{out}_raw"
    bucketed = Bucketizer(splits=splits, inputCol=col, outputCol=tmp, handleInvalid="keep").transform(
        df.withColumn(col, F.col(col).cast("double")) if dict(df.dtypes)[col] != "double" else df)
    idx = F.col(tmp).cast("long")
    last = len(splits) - 2
    return bucketed.withColumn(out, (F.lit(last) - idx) if descending else idx).drop(tmp)


def global_running_totals(df: DataFrame, order: list[str], weights: list[str], n_buckets: int,
                          bucket: Column, prefix: str = "_cum_") -> DataFrame:
    """Running totals of ``weights`` over the whole table in ``order``, without
    a single-task window.

    ``bucket`` must be non-negative and non-decreasing in ``order`` (for
    instance from :func:`with_quantile_bucket`, or the top bits of a uniform
    hash); each bucket is then one partition and earlier buckets' totals are
    added back from a table of ``n_buckets`` rows.
    """
    keyed = df.withColumn(KEY, F.lit("all")).withColumn(BUCKET, bucket).repartition(n_buckets, KEY, BUCKET)
    totals = keyed_running_totals_multi(keyed, order, weights, prefix)
    return totals.drop(KEY, BUCKET)


def keyed_running_totals_multi(events: DataFrame, order: list[str], weights: list[str],
                               prefix: str = "_cum_") -> DataFrame:
    """:func:`keyed_running_totals` for a multi-column order in which no two
    rows tie (a ROWS frame), for non-negative buckets only."""
    inside = Window.partitionBy(KEY, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = events.select("*", *[F.sum(w).over(inside).alias(f"_run_{w}") for w in weights])
    totals = events.groupBy(KEY, BUCKET).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(KEY, BUCKET, *[
        F.coalesce(F.sum(F.col(f"_tot_{w}")).over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights])
    # One row per bucket: a bounded table, safe to broadcast.
    joined = local.join(F.broadcast(offsets), on=[KEY, BUCKET], how="inner")
    return joined.select(*events.columns, *[
        (F.col(f"_off_{w}") + F.col(f"_run_{w}")).cast("long").alias(f"{prefix}{w}") for w in weights])
