"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length, then if they begin alike, and
only those that agree in both are hashed whole. Groups are never broadcast or sent to
the rows themselves: a bitmap of fixed size says which lengths and beginnings occur
more than once. A bit may stand for another value too, which costs one more hash and
changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import joined_by_frequency, stored, with_membership

#: Code points at the start of a text that are compared before all of it is.
PREFIX = 256


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")


def with_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``documents`` without its text, and how it stands to equal texts.

    ``keep_id`` is the largest key among the rows with the same text, ``group_size``
    their number, and ``kept`` is true for exactly one of them: one with that key. NULL
    and empty texts are equal. A row whose key is NULL stays only if its group has no
    key. Other columns pass through; columns of the three new names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "keep_id", "group_size", "kept")]
    sizes = documents.select(F.octet_length(whole).alias("size"), F.xxhash64(F.substr(whole, F.lit(1), F.lit(PREFIX))).alias("beginning"))
    sizes = stored(sizes, "text_sizes")
    alike = with_membership(sizes, _repeated(sizes, "size"), ["size"], "alike").where("alike")
    rows = documents.select(F.struct(*others).alias("document"), F.col(key).alias("id"), whole.alias("text"),
                            F.octet_length(whole).alias("size"), F.xxhash64(F.substr(whole, F.lit(1), F.lit(PREFIX))).alias("beginning"))
    rows = with_membership(rows, _repeated(alike, "size", "beginning"), ["size", "beginning"], "open")
    rows = stored(rows.select("document", "id", F.monotonically_increasing_id().alias("row"),
                              F.when(F.col("open"), F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "text_digests")
    best = F.max(F.struct("id", "row"))
    groups = stored(rows.where("digest IS NOT NULL").groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")), "equal_texts")
    grouped = joined_by_frequency(rows.where("digest IS NOT NULL"), groups, ["digest"], "group_size")
    single = rows.where("digest IS NULL").select("*", F.struct("id", "row").alias("best"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(single).select("document.*", F.col("best.id").alias("keep_id"), "group_size",
                                              (F.col("row") == F.col("best.row")).alias("kept"))
