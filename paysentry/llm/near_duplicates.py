"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint is the bitwise majority of the hashes of its word shingles,
so texts that differ in little have fingerprints that differ in few bits. The
64 bits are split into blocks; two fingerprints within the allowed distance agree
on at least two whole blocks, so only fingerprints that share two blocks are
joined, and their distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.components import connected_components
from paysentry.llm.storage import joined_by_frequency, stored

#: Seed of the shingle hashes.
SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
STEP = 1 << 16
#: Buckets of shared blocks with more fingerprints are linked through neighbours instead of pairs.
PAIRED_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer.

    Words are runs of non-white-space characters with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words, or NULL,
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), STEP):
        spans = zip(starts[at: at + STEP].tolist(), ends[at: at + STEP].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> Column:
    """The fingerprint column of ``documents``' column ``text``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(documents[text])


def near_duplicate_groups(documents: DataFrame, max_distance: int = 2, shingle_words: int = 3,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest key reachable over links. Rows with
    equal texts share a fingerprint and hence a component; a row whose key is
    NULL gets the component of its text (NULL if no row in it has a key).
    Repeated rows come out as often as they went in.
    """
    prints = stored(documents.select(F.col(key).alias("id"), with_fingerprints(documents, text, shingle_words)
                                     .alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
                      "distinct_fingerprints")
    roots = connected_components(links_between(distinct.select("fingerprint"), max_distance))
    linked = roots.join(distinct, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_id")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = linked.join(groups, "root").select("fingerprint", F.col("component_id").alias("linked_id"))
    components = stored(distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("linked_id", "first_id").alias("component_id")), "fingerprint_components")
    return joined_by_frequency(prints, components, ["fingerprint"], "copies").select(F.col("id").alias(key), "fingerprint", "component_id")


def links_between(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within
    ``max_distance`` bits of each other, and no others."""
    blocks = stored(fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_block_masks(max_distance))])).alias("share")).select("fingerprint", "share.*"), "blocks")
    sizes = stored(blocks.groupBy("blocks", "bits").agg(F.count("*").alias("size")), "block_sizes")
    shared = stored(joined_by_frequency(blocks, sizes, ["blocks", "bits"], "size").where("size > 1"), "shared_blocks")
    few = shared.where(F.col("size") <= PAIRED_BUCKET)
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), ["blocks", "bits"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))
    many = shared.where(F.col("size") > PAIRED_BUCKET).select("fingerprint").distinct()
    return pairs.select("a", "b").union(_links_through_neighbours(many, max_distance))


def _block_masks(max_distance: int) -> list[int]:
    """Bit masks of every pair of blocks, as signed longs. With two blocks more
    than bits may differ, close fingerprints agree on one of these pairs."""
    edges = [round(64 * i / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _links_through_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links for crowded buckets, without comparing their members pairwise.

    Fingerprints within distance d meet at a bit pattern that is at most d // 2
    bits from one of them and the rest from the other. Every fingerprint is put
    at all patterns so near to it, and those at a pattern are linked to the
    smallest one on the nearer side. A pattern has few neighbours, however
    crowded the bucket, so no group grows with the data.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [(_signed(sum(1 << b for b in bits)), n) for n in range(far + 1) for bits in combinations(range(64), n)]
    placed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(mask).alias("mask"), F.lit(n).alias("bits")) for mask, n in flips])).alias("flip"))
    placed = placed.select("fingerprint", (F.col("flip.bits") <= near).alias("nearer"),
                           F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("pattern"))
    hubs = placed.where("nearer").groupBy("pattern").agg(F.min("fingerprint").alias("hub"))
    return placed.join(hubs, "pattern").where("hub != fingerprint").select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
