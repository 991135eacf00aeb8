"""Resampling of documents towards a target text, by importance.

A feature is a run of one or two words, and its gain says how much more often the
target uses such features than the corpus does. Features are counted by a hash of
fixed range, so the tables stay small however large the corpus is. Documents are
drawn by their mean gain plus Gumbel noise from their id, which samples them without
repeats in proportion to the exponential of the mean gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.ranking import with_running_totals
from paysentry.llm.storage import stored

#: Buckets that features are counted in.
BUCKETS = 10_000
#: Bytes of text whose features are interned together.
BLOCK = 1 << 20
#: Words are runs of these bytes, A-Z in lower case; all others become spaces.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: The constants of XXH64.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)
#: What a byte adds to a CRC-32: the checksum of that byte, without the final inversions.
CRC_TABLE = np.array([crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _parts(text: str) -> Iterator[tuple[list[bytes], bool]]:
    """The words of ``text``, those of a long one in several lists. Each list but the
    first begins with the last word of the one before, which the flag tells."""
    data = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    at, last = 0, []
    while at < len(data):
        end = len(data) if at + BLOCK >= len(data) else data.rfind(b" ", at, at + BLOCK)
        end = end if end > at else data.find(b" ", at + 1)
        end = len(data) if end < 0 else end
        if words := data[at:end].split():
            yield last + words, bool(last)
            last = words[-1:]
        at = end


def _lanes(data: bytes) -> np.ndarray:
    """For every byte of ``data``, the eight bytes from there on as one number."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def _keys(data: bytes, lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64 of ``lengths`` bytes of ``data`` at ``starts``; those of fewer than 32 bytes,
    nearly all, are hashed side by side, in steps of eight, four and one bytes."""
    turned = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    key = lengths.astype(np.uint64) + PRIMES[4]
    at, left = starts.copy(), lengths.copy()
    while len(rows := np.flatnonzero(left >= 8)):
        mixed = turned(lanes[at[rows]] * PRIMES[1], 31) * PRIMES[0]
        key[rows] = turned(key[rows] ^ mixed, 27) * PRIMES[0] + PRIMES[3]
        at[rows] += 8
        left[rows] -= np.where(lengths[rows] < 32, 8, left[rows])
    rows = np.flatnonzero(left >= 4)
    key[rows] = turned(key[rows] ^ ((lanes[at[rows]] & np.uint64(0xFFFFFFFF)) * PRIMES[0]), 23) * PRIMES[1] + PRIMES[2]
    at[rows] += 4
    left[rows] -= 4
    while len(rows := np.flatnonzero(left > 0)):
        key[rows] = turned(key[rows] ^ ((lanes[at[rows]] & np.uint64(0xFF)) * PRIMES[4]), 11) * PRIMES[0]
        at[rows] += 1
        left[rows] -= 1
    key = (key ^ (key >> np.uint64(33))) * PRIMES[1]
    key = (key ^ (key >> np.uint64(29))) * PRIMES[2]
    key ^= key >> np.uint64(32)
    for i in np.flatnonzero(lengths >= 32).tolist():
        key[i] = xxhash.xxh64_intdigest(data[starts[i]: starts[i] + lengths[i]])
    return key


def _same_bytes(data: bytes, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether ``lengths`` bytes of ``data`` at ``a`` equal those at ``b``."""
    same = np.ones(len(a), bool)
    rows = np.flatnonzero(lengths < 32)
    at = 0
    while len(rows):
        unused = (8 * np.maximum(8 - (lengths[rows] - at), 0)).astype(np.uint64)
        same[rows] &= ((lanes[a[rows] + at] ^ lanes[b[rows] + at]) << unused) == 0
        at += 8
        rows = rows[lengths[rows] > at]
    for i in np.flatnonzero(lengths >= 32).tolist():
        same[i] = data[a[i]: a[i] + lengths[i]] == data[b[i]: b[i] + lengths[i]]
    return same


def _checksums(data: bytes, lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ``lengths`` bytes of ``data`` at ``starts``, short ones byte by byte side by side."""
    found = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    rows, at = np.flatnonzero(lengths < 32), 0
    while len(rows := rows[lengths[rows] > at]):
        mixed = found[rows] ^ lanes[starts[rows] + at].astype(np.uint32)
        found[rows] = CRC_TABLE[mixed & np.uint32(0xFF)] ^ (found[rows] >> np.uint32(8))
        at += 1
    found ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(lengths >= 32).tolist():
        found[i] = crc32(data[starts[i]: starts[i] + lengths[i]])
    return found


class GramTable:
    """The distinct grams of some text in an open-addressed table.

    ``slot`` says for each occurrence where its gram lies; ``bucket`` and ``count``
    hold each slot's hash bucket and number of occurrences. A gram's place follows from
    its XXH64; where the place holds a gram with other bytes, the next one is tried.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        lanes, lengths = _lanes(data), ends - starts
        keys = _keys(data, lanes, starts, lengths)
        size = 1 << (2 * len(keys)).bit_length()
        holder = np.full(size, -1, np.int32)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int32)
        rest = np.arange(len(keys), dtype=np.int32)
        while len(rest):
            at = self.slot[rest]
            free = holder[at] < 0
            holder[at[free]] = rest[free]
            held = holder[at]
            found = keys[held] == keys[rest]
            check = np.flatnonzero(found & (held != rest))
            held, own = held[check], rest[check]
            found[check] = (lengths[held] == lengths[own]) & _same_bytes(data, lanes, starts[held], starts[own], lengths[own])
            rest = rest[~found]
            self.slot[rest] = (self.slot[rest] + 1) & (size - 1)
        used = np.flatnonzero(holder >= 0)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, np.int32)
        first = holder[used]
        self.bucket[used] = _checksums(data, lanes, starts[first], lengths[first]) % BUCKETS


def gram_tables(texts: list[str]) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """Tables over some text at a time, each with the number of the text that every
    occurrence is in, and the numbers of the texts that its words are in."""
    group: list[tuple[int, list[bytes], bool]] = []
    size = 0
    for number, text in enumerate(texts):
        for words, repeated in _parts(text):
            group.append((number, words, repeated))
            size += sum(map(len, words))
            if size >= BLOCK:
                yield _table(group)
                group, size = [], 0
    if group:
        yield _table(group)


def _table(group: list[tuple[int, list[bytes], bool]]) -> tuple[GramTable, np.ndarray, np.ndarray]:
    data = b" ".join(chain.from_iterable(words for _, words, _ in group))
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20), len(data))
    starts = np.append(0, ends[:-1] + 1)
    numbers, sizes, repeated = (np.array(v) for v in zip(*((n, len(words), again) for n, words, again in group)))
    text, last = np.repeat(numbers, sizes), np.cumsum(sizes) - 1
    single = np.ones(len(ends), bool)
    single[(last - sizes + 1)[repeated]] = False
    first = np.delete(np.arange(len(ends)), last)
    table = GramTable(data, np.append(starts[single], starts[first]), np.append(ends[single], ends[first + 1]))
    return table, np.append(text[single], text[first]), text[single]


def bucket_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. The driver gets one number
    for each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for table, _, _ in gram_tables(batch["text"].fillna("").tolist()):
                totals += np.bincount(table.bucket, table.count, BUCKETS).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "features": totals[used]})

    found = documents.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, features long")
    totals = np.zeros(BUCKETS)
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[row["bucket"]] = row["features"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier the target is than the corpus
    to hold a feature of each bucket, rounded down; every bucket counts once more than found."""
    scale = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * scale[0] / ((s + 1) * scale[1])))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resampled(documents: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, those with the highest scores; of equal scores, the smaller key first. They
    are ranked from 1; ``rank`` is NULL for the others. ``target`` has a column of the
    same name ``text``. NULL and empty texts have no features and weight 0. A NULL key
    draws its noise as an empty one; repeated keys share theirs.
    """
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, text))

    @F.pandas_udf("n_words long, n_features long, gain long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = np.zeros((3, len(texts)), np.int64)
        for table, owners, word_owners in gram_tables(texts.fillna("").tolist()):
            found[0] += np.bincount(word_owners, minlength=len(texts))
            found[1] += np.bincount(owners, minlength=len(texts))
            found[2] += np.bincount(owners, gains[table.bucket][table.slot], len(texts)).astype(np.int64)
        return pd.DataFrame(dict(zip(("n_words", "n_features", "gain"), found)))

    uniform = (F.conv(F.substr(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256),
                               F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(F.lit(0)).cast("long")
    rows = documents.select(F.col(key).alias("id"), weigh(documents[text]).alias("w")).select("id", "w.*")
    rows = stored(rows.select("id", "n_words", "n_features", weight.alias("weight"),
                              (weight + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score")), "document_weights")
    eligible = rows.where(F.col("n_words") >= least_words).select("*", (-F.col("score")).alias("falling"), F.lit(1).cast("long").alias("one"))
    drawn = percent * eligible.count() // 100
    ranked = with_running_totals(eligible, None, ["falling", "id"], {"place_in_order": "one"})
    rank = F.when(F.col("place_in_order") <= drawn, F.col("place_in_order"))
    others = rows.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).select(*others.columns).union(others).select(
        F.col("id").alias(key), "n_features", "weight", "score", "rank")
