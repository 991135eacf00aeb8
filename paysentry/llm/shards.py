"""Deals documents out to shards of bounded size by extendible hashing.

A shard holds the documents whose hash begins with its bits. Only a shard that is too
large is split, on its next bit, so sizes stay close to the limit however documents
vary, and a document's shard depends on its own row and its neighbours' sizes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import broadcast_if_small, stored

#: Bits by which the directory grows at a time.
STEP = 8


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of ``hash``, as text."""
    return F.substr(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def with_shards(documents: DataFrame, most_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``shard`` and ``shard_bytes`` for every document.

    ``shard`` is a string of bits, and the texts of a shard have at most ``most_bytes``
    bytes together. Rows that no hash can tell apart (a single longer text, or
    repeats of one row) stay together, whatever their size. NULL counts as an empty
    text; an empty table has no shards.
    """
    rows = stored(documents.select(F.col(key).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                                   F.xxhash64(key, text).alias("hash")), "document_sizes")
    dealt, open_rows = None, rows
    for depth in range(0, 64, STEP):
        directory = stored(_directory(open_rows, depth, most_bytes), "shard_directory")
        placed = open_rows.withColumn("bin", _prefix(depth + STEP)).join(broadcast_if_small(directory), "bin").drop("bin")
        done = placed.where("shard IS NOT NULL")
        dealt = done if dealt is None else dealt.union(done)
        if directory.where("shard IS NULL").isEmpty():
            break
        open_rows = placed.where("shard IS NULL").select("id", "n_bytes", "hash")
    return dealt.select(F.col("id").alias(key), "n_bytes", "shard", "shard_bytes")


def _directory(rows: DataFrame, depth: int, most_bytes: int) -> DataFrame:
    """The shard of each bin of ``depth + STEP`` bits: the shortest prefix, of
    ``depth`` bits or more, that fits; NULL if even the bin is too large."""
    bins = rows.groupBy(_prefix(depth + STEP).alias("bin")).agg(
        F.sum("n_bytes").alias("bytes"), F.min("hash").alias("least"), F.max("hash").alias("most"))
    prefixes = bins.select("*", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("bits")).withColumn(
        "prefix", F.substr("bin", F.lit(1), F.col("bits")))
    sums = prefixes.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"), F.min("least").alias("least"), F.max("most").alias("most"))
    fitting = sums.where((F.col("shard_bytes") <= most_bytes) | (F.col("least") == F.col("most"))).select("prefix", "shard_bytes")
    return prefixes.join(fitting, "prefix", "left").groupBy("bin").agg(
        F.min_by(F.struct("prefix", "shard_bytes"), F.when(F.col("shard_bytes").isNotNull(), F.col("bits"))).alias("s")
    ).select("bin", F.when(F.col("s.shard_bytes").isNotNull(), F.col("s.prefix")).alias("shard"), "s.shard_bytes")


def write_shards(documents: DataFrame, path: str, most_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``documents`` as a new Parquet table at ``path`` with a folder for each
    shard, and return what ``with_shards`` says. Keys must be unique and not NULL."""
    dealt = stored(with_shards(documents, most_bytes, key, text), "document_shards")
    documents.drop("shard").join(dealt.select(key, "shard"), key).repartition("shard").write.partitionBy("shard").parquet(path)
    return dealt
