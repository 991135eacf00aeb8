"""Results of corpus jobs and pipeline stages against brute force on a small folder of
tables, and operators on tables whose columns have the names that they use themselves.
All names, addresses and credentials in the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysentry.llm import benchmark_overlap, jobs, personal_data, secrets, shards

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _sentence(seed, words=40):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(3, 9))) for _ in range(words))


ITEMS = [("7", _sentence(1, 30)), ("10", _sentence(2, 12)), ("x", "Zq wv"), (None, _sentence(3, 15)), ("e", None)]
TEXTS = [None, "", " \n", _sentence(9), f"{_sentence(10)} {ITEMS[0][1].upper()} zq-wv {ITEMS[1][1]}", f"é {ITEMS[0][1][:90]}", "zq wv",
         "é jo@mail.example.org 10.0.0.1 or 4111 1111 1111 1111, +1 (555) 010-9999 and a@b.c",
         f"é api_key: 'abcdefgh12' AKIA{'Q7' * 8} {'0f' * 20} token=short", _sentence(11, 30_000), _sentence(9)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_overlap_job_equals_brute_force(spark, folder):
    words = lambda text: re.findall(WORD, (text or "").lower())
    for row in jobs.documents_with_benchmark_text(spark, folder).collect():
        own, hit, found = words(TEXTS[row.doc_id]), set(), set()
        for item, text in ITEMS:
            passage = words(text)
            n = min(10, len(passage))
            windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
            starts = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in windows]
            hit.update(at for i in starts for at in range(i, i + n))
            found |= {item} if starts and item else set()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)), row.doc_id


def _spans(text, patterns):
    return [(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)]


def test_personal_data_job_writes_spans_by_kind(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_personal_data(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    expected = _spans(TEXTS[7], {"email": r"jo@mail\.example\.org|a@b\.c", "ip": r"10\.0\.0\.1", "card": "4111 1111 1111 1111", "phone": r"\+1 \(555\) 010-9999"})
    written = ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
    assert (rows[7].n_email, rows[7].n_ip, rows[7].n_card, rows[7].n_phone) == (2, 1, 1, 1)
    assert (rows[7].base_sha256, rows[7].spans) == (sha(written), written)
    assert all((r.base_sha256, r.spans) == (sha(""), "") for i, r in rows.items() if i != 7)


def test_secrets_job_writes_spans_by_start(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    expected = _spans(TEXTS[8], {"assign": "api_key: 'abcdefgh12", "access": "AKIA[A-Z0-9]+", "hex": "(0f){20}"})
    assert (rows[8].n_assign, rows[8].n_access, rows[8].n_hex) == (1, 1, 1)
    assert rows[8].base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in sorted(expected, key=lambda s: s[1])))
    assert rows[0].spans == rows[1].spans == ""


def test_copies_job_keeps_the_largest_id(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_copies(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept, rows[i].text_sha256) == (max(same), len(same), i == max(same), sha(text or ""))


OWN_NAMES = ["text_key", "words", "fits", "known", "hashes", "start", "window", "word", "private_", "bytes"]


@pytest.mark.parametrize("apply", [
    lambda docs, items: benchmark_overlap.with_overlap(docs, items),
    lambda docs, items: personal_data.with_personal_data(docs),
    lambda docs, items: secrets.with_secrets(docs),
    lambda docs, items: shards.with_shards(docs, 1 << 20).join(docs, "doc_id"),
], ids=["overlap", "personal data", "secrets", "shards"])
def test_columns_of_any_name_stay(spark, folder, apply):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.lit("own") for n in OWN_NAMES})
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = apply(docs, items).select("doc_id", "text", *OWN_NAMES).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(r[n] == "own" for r in rows for n in OWN_NAMES)
    assert apply(docs.limit(0), items).count() == 0


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("text_key", F.lit("own")).withColumn("n_chars", F.length("text").cast("long"))
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, folder)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 7, 8, 9, 10]
    private = corpus_pipeline.remove_personal_data(spark, docs, folder)
    assert private.columns == docs.columns
    rows = {r.doc_id: r for r in private.collect()}
    assert rows[7].text == "é <EMAIL> <IP> or <CARD>, <PHONE> and <EMAIL>" and rows[7].n_chars == len(rows[7].text)
    assert rows[3].text == TEXTS[3] and len(rows) == len(TEXTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
