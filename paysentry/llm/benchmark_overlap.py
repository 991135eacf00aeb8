"""Finds documents that contain passages of benchmark items.

Winnowing: of the word 5-grams in every 10 words, the one with the smallest hash is a
fingerprint. Equal passages of 10 words or more always share one, wherever they
stand, so joining the few fingerprints finds every document worth a closer look.
There the hits are extended: every window of 10 words is compared, and all words in
matching windows count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import broadcast_if_small, stored

#: Words: runs of ASCII letters and digits and all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Arrays are exploded as "outer" below: a plain explode makes the optimizer test their
# size first, which computes them once more for every level of nesting.

#: Words in a passage that counts as shared, and in a fingerprinted gram.
WINDOW, GRAM = 10, 5


def _with_word_hashes(df: DataFrame, text: str) -> DataFrame:
    """``hashes`` of the words of ``text``, A-Z in lower case."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(F.coalesce(small, F.lit("")), F.lit(WORD), F.lit(0))
    return df.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))


def _starts(length: int | Column) -> Column:
    """Where windows of ``length`` words start; none if the text is shorter."""
    last = F.size("hashes") - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.expr("CAST(array() AS array<int>)"))


def _run(at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get("hashes", at + i) for i in range(length)])


def _with_fingerprints(df: DataFrame) -> DataFrame:
    """``fingerprints``: the smallest gram hash of each window, each once."""
    grams = df.withColumn("grams", F.transform(_starts(GRAM), lambda at: _run(at, GRAM)))
    least = lambda at: F.least(*[F.get("grams", at + i) for i in range(WINDOW - GRAM + 1)])
    return grams.withColumn("fingerprints", F.array_distinct(F.transform(_starts(WINDOW), least)))


def _windows(df: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Every window of ``length`` words: where it starts and its hash."""
    return df.select(*keys, F.lit(length).alias("length"), F.posexplode_outer(
        F.transform(_starts(length), lambda at: _run(at, length))).alias("start", "window"))


def shared_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``text_key``, ``start``, ``length`` (in words) and ``item_id`` of every window of
    ``texts`` (``text_key``, ``text``) that occurs in ``items`` (``item_id``, ``text``).

    An item shorter than a window is one window of its own; such items are looked up
    by their whole length. Items without words have no windows.
    """
    items = stored(_with_word_hashes(items, "text").select("item_id", "hashes").where(F.size("hashes") > 0), "item_words")
    lengths = sorted(row[0] for row in items.select(F.least(F.size("hashes"), F.lit(WINDOW))).distinct().collect())
    hashed = _with_word_hashes(texts, "text").select("text_key", "hashes")
    found = None
    for length in lengths:
        own = items.where(F.size("hashes") >= WINDOW if length == WINDOW else F.size("hashes") == length)
        windows = broadcast_if_small(stored(_windows(own, ["item_id"], length).select("item_id", "window").distinct(), "item_windows"))
        if length == WINDOW:
            prints = broadcast_if_small(stored(_with_fingerprints(own).select(F.explode_outer("fingerprints").alias("print")).distinct(),
                                               "item_fingerprints"))
            near = stored(_with_fingerprints(hashed).select("text_key", F.explode_outer("fingerprints").alias("print"))
                          .join(prints, "print").select("text_key").distinct(), "texts_to_compare")
            candidates = _with_word_hashes(texts.join(broadcast_if_small(near), "text_key"), "text")
        else:
            candidates = hashed
        hits = _windows(candidates, ["text_key"], length).join(windows, "window").select("text_key", "start", "length", "item_id")
        found = hits if found is None else found.union(hits)
    if found is None:
        return texts.select("text_key", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).alias("item_id")).limit(0)
    return found


def with_overlap(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside shared passages) and
    ``item_ids`` (the items with such passages, as sorted strings).

    Columns of these names are replaced. NULL and empty texts have no words and share
    nothing; an item whose id is NULL is found but not listed.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "n_hit", "item_ids")])
    keyed = documents.select(others.alias("document"), F.col(text).alias("text"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_key"))
    hits = shared_passages(keyed.select("text_key", "text"), items)
    ends = F.aggregate(F.sort_array(F.col("passages")), F.expr("named_struct('until', 0, 'words', 0L)"), lambda done, p: F.struct(
        F.greatest(done["until"], p["start"] + p["length"]).alias("until"),
        (done["words"] + F.greatest(p["start"] + p["length"] - F.greatest(done["until"], p["start"]), F.lit(0))).alias("words")),
        lambda done: done["words"])
    found = stored(hits.groupBy("text_key").agg(F.collect_set(F.struct("start", "length")).alias("passages"),
                                                F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
                   .select("text_key", ends.alias("n_hit"), "item_ids"), "shared_passages")
    return keyed.join(broadcast_if_small(found), "text_key", "left").select(
        "document.*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.expr("CAST(array() AS array<string>)")).alias("item_ids"))
