"""Exact duplicates, resampling and prefix trees against brute force on small tables.
All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paysentry.llm import conversation_tree, exact_duplicates, importance, jobs
from paysentry.llm.storage import looked_up, stored, with_membership


def test_one_of_equal_texts_stays(spark):
    long = "x" * 300_000
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "a"), (6, long), (7, long), (8, long[:-1] + "y"),
            (9, "c"), (9, "c"), (None, "d"), (None, "d"), (10, "same beginning" * 30 + "1"), (11, "same beginning" * 30 + "2")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, digest string, kept string")
    found = exact_duplicates.with_copies(docs)
    assert found.columns == ["doc_id", "digest", "keep_id", "group_size", "kept"]
    members = defaultdict(list)
    for key, text in rows:
        members[text or ""].append(key)
    best = lambda keys: max((k for k in keys if k is not None), default=None)
    got = found.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter(
        (key, best(members[text or ""]), len(members[text or ""])) for key, text in rows)
    assert Counter(r.doc_id for r in got if r.kept) == Counter(best(keys) for keys in members.values())
    assert exact_duplicates.with_copies(docs.limit(0)).count() == 0


def test_membership_misses_no_member(spark):
    rows = stored(spark.range(3000).select("id", F.lit("x").alias("bit")), "test_rows")
    members = stored(rows.where("id % 3 = 0").select("id", (F.col("id") * 2).alias("double")), "test_members")
    marked = with_membership(rows, members.select("id"), ["id"], "may_be").collect()
    assert all(r.may_be for r in marked if r.id % 3 == 0) and sum(r.may_be for r in marked) < 1100
    for most in (10, 5000):
        assert {tuple(r) for r in looked_up(rows, members, "id", most).collect()} == {
            (i, "x", 2 * i if i % 3 == 0 else None) for i in range(3000)}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [*words, *map(" ".join, zip(words, words[1:]))]


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_gram_tables_count_every_feature(monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK", block)
    texts = ["The cat, the CAT", "", "é中 x-y", "w" * 100 + " " + "w" * 100, "  ", " ".join(f"n{i % 50}" for i in range(500))]
    counts, words = np.zeros((len(texts), importance.BUCKETS), int), np.zeros(len(texts), int)
    for table, owners, word_owners in importance.gram_tables(texts):
        np.add.at(counts, (owners, table.bucket[table.slot]), 1)
        words += np.bincount(word_owners, minlength=len(texts))
        assert table.count.sum() == len(owners)
    for number, text in enumerate(texts):
        own, features = _features(text)
        expected = Counter(crc32(f.encode()) % importance.BUCKETS for f in features)
        assert {b: n for b, n in enumerate(counts[number].tolist()) if n} == expected
        assert words[number] == len(own)


def test_keys_and_checksums_equal_the_libraries():
    data = bytes(np.random.default_rng(1).integers(0, 256, 200, np.uint8))
    starts, lengths = np.arange(64), np.arange(64)
    lanes = importance._lanes(data)
    parts = [data[a:a + n] for a, n in zip(starts, lengths)]
    assert importance._keys(data, lanes, starts, lengths).tolist() == [xxhash.xxh64_intdigest(p) for p in parts]
    assert importance._checksums(data, lanes, starts, lengths).tolist() == [crc32(p) for p in parts]


def test_grams_with_the_same_key_stay_apart(monkeypatch):
    monkeypatch.setattr(importance, "_keys", lambda data, lanes, starts, lengths: np.zeros(len(starts), np.uint64))
    (table, owners, _), = importance.gram_tables(["one two one three"])
    assert sorted(table.count[table.count > 0].tolist()) == [1, 1, 1, 1, 1, 2]
    assert len(set(table.slot.tolist())) == 6


def test_resampling_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    topics = [["court", "law", "judge", "appeal"], ["goal", "ball", "team", "match"]]
    texts = [" ".join(rng.choice(topics[i % 2], 30)) for i in range(60)] + [None, "", "short text", "Law! " * 2000]
    target = [" ".join(rng.choice(topics[0], 30)) for _ in range(5)] + [None]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("rank", F.lit("clash"))
    corpus, wanted = (Counter(crc32(f.encode()) % 10_000 for t in rows for f in _features(t)[1]) for rows in (texts, target))
    total, most = corpus.total(), wanted.total()
    expected = {}
    for key, text in enumerate(texts):
        words, features = _features(text)
        buckets = [crc32(f.encode()) % 10_000 for f in features]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000.0) / ((corpus[b] + 1) * (most + 10_000.0)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        expected[key] = [key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), None, len(words)]
    ranked = sorted((r for r in expected.values() if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[: 25 * len(ranked) // 100], 1):
        row[4] = rank
    got = importance.resampled(table(texts), table(target), 25).collect()
    assert sorted(tuple(r) for r in got) == [tuple(r[:5]) for r in expected.values()]
    assert importance.resampled(table(texts).limit(0), table(target), 25).count() == 0


def _tree(conversations):
    """Nodes and what ends in them, by brute force over (role, text) sequences."""
    members, children, nodes = defaultdict(list), defaultdict(list), {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    for path in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(k) for k in sorted(members[path]) if conversations[k] == path)
        nodes[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                       sum(n[5] for n in below) or 1, own + sum(n[6] for n in below), hashlib.sha256(ends.encode()).hexdigest())
        if path:
            children[path[:-1]].append(path)
    return Counter(nodes.values())


def test_prefix_tree_equals_brute_force(spark):
    long = tuple(("user", f"turn {i} é") for i in range(30))
    conversations = {
        1: long, 2: long, 3: long[:8], 4: long[:16] + (("user", "other"),), 5: long[:20] + (("user", "end"),), 6: (), 7: (("", ""),),
        8: long[:3], 9: (("user", "turn 0 é"), ("assistant", "turn 1 é")), 10: (("", ""), ("user", "x")), 11: tuple(("", "same") for _ in range(12)),
        12: long[:17], 13: (("ab", "c"),), 14: (("a", "bc"),)}
    rows = [(key, None if at == 0 else at, role or None, text or None) for key, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    ids = spark.createDataFrame([(k,) for k in [*conversations, 1, None]], "conv_id long")
    assert Counter(map(tuple, jobs.shared_openings(turns, ids).collect())) == _tree(conversations)
    nodes, ends = conversation_tree.prefix_tree(turns.limit(0))
    assert nodes.count() == 0 and ends.count() == 0
