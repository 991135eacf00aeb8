"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import work_folder

#: Bits of a table of members, in pages of 32,768 bits: 8 MiB at most.
MEMBER_BITS, PAGE = 1 << 26, 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table below ``spark.checkpoint.dir`` and read it back.

    Later steps then read finished files: several uses don't compute the plan
    again, and a lost executor costs only the tasks that it was running.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most
    ``most_rows`` rows; beyond that the join shuffles, with the same result."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def joined_by_frequency(rows: DataFrame, lookup: DataFrame, keys: list[str], frequency: str, most_frequent: int = 10_000) -> DataFrame:
    """Inner join of the stored tables ``rows`` and ``lookup`` on ``keys``, with no task
    that gets all rows of a very frequent key.

    ``lookup`` has one row for each key and says in ``frequency`` how many of ``rows``
    have it. Fewer than ``most_frequent`` keys can each hold more than that part of
    all rows, so those are broadcast; the others shuffle. NULL keys match nothing.
    """
    frequent = F.col(frequency) * most_frequent > rows.count()
    common = F.broadcast(lookup.where(frequent))
    return rows.join(common, keys).unionByName(
        rows.join(common.select(*keys), keys, "left_anti").join(lookup.where(~frequent), keys))


def with_membership(rows: DataFrame, members: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``rows`` with ``out``: false only if ``members`` has no row with the same ``keys``.

    What is broadcast is a bitmap of hashes of fixed size, however many members there
    are, so the rows need no shuffle. Now and then it is true without such a member, more
    often the more there are: use it to leave out work, not to decide.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(MEMBER_BITS))
    pages = stored(members.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PAGE).alias("bitmap_page")).agg(
        F.bitmap_construct_agg(F.col("bit") % PAGE).alias("bitmap_bits")), "members")
    at = (bit % PAGE).cast("int")
    byte = F.conv(F.hex(F.substr("bitmap_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bitmap_page", F.floor(bit / PAGE)).join(F.broadcast(pages), "bitmap_page", "left")
            .withColumn(out, F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("bitmap_page", "bitmap_bits"))


def looked_up(rows: DataFrame, lookup: DataFrame, key: str, most_rows: int = 20_000) -> DataFrame:
    """``rows`` with the other columns of the stored table ``lookup``, which has at most
    one row for each ``key``; NULL where it has none. If it is too large for a broadcast,
    only rows that may be in it are shuffled, and the others stay where they are."""
    if lookup.limit(most_rows + 1).count() <= most_rows:
        return rows.join(F.broadcast(lookup), key, "left")
    marked = with_membership(rows, lookup, [key], "may_match")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema if f.name != key]
    found = marked.where("may_match").drop("may_match").join(lookup, key, "left")
    return found.unionByName(marked.where("NOT may_match").select(*rows.columns, *absent))
