"""Corpus operators against brute force on small tables that the tests make up,
with NULL, empty, repeated and odd rows. All names, numbers and credentials in the
texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysentry.llm import (
    benchmark_overlap,
    byte_pairs,
    host_trust,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    secrets,
    shards,
    spans,
    token_counts,
)
from paysentry.llm.components import connected_components
from paysentry.llm.pieces import split
from paysentry.llm.text_measures import measure, measured

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n", "a", "it's we'll '' 'x", "x  y\t\nz ", "é中 ٣½ \U0001f600!", "a" * 5000, "  " * 900 + "b", "<|endoftext|> a <|endoftext|>"]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _sentence(seed, words=40):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(3, 9))) for _ in range(words))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (None, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(9)}


@pytest.mark.parametrize("paired", [64, 1])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, paired, distance):
    monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", paired)
    if distance == 3 and paired == 1:
        pytest.skip("2,000 patterns a fingerprint take long")
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(-2**62, 2**62, 12)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in list(values) for a, b in rng.integers(0, 62, (6, 2))}
    links = near_duplicates.links_between(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    got = {r.node: r.root for r in connected_components(links).collect()}
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    assert {v: got.get(v, v) for v in values} == root


def test_near_copies_share_a_component(spark):
    text = _sentence(1, 400)
    docs = _documents(spark, [_sentence(2), text, text.upper(), text + " end", None, "", text]).withColumn("root", F.lit(1))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 1}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    copied, other, unnamed = _sentence(1, 400), _sentence(2, 400), _sentence(3, 400)
    rows = [(1, copied), (1, copied), (2, copied + " end"), (None, copied), (2, other), (None, unnamed), (None, unnamed.upper()), (None, _sentence(4, 400))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text.lower()) for r in kept.collect()) == Counter([rows[0], rows[4], rows[5], rows[7]])


def test_pieces_follow_the_split_pattern(monkeypatch):
    regex = pytest.importorskip("regex")
    texts = [t or "" for t in ODD_TEXTS]
    for window in (1 << 20, 64):
        monkeypatch.setattr("paysentry.llm.pieces.WINDOW", window)
        got = {i: [] for i in range(len(texts))}
        for number, found in split(texts):
            got[number] += found
        assert list(got.values()) == [regex.findall(PATTERN, t) for t in texts]


def test_encoding_equals_the_library_and_decodes_back(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = _documents(spark, ODD_TEXTS).withColumn("decoded", F.lit("clash"))
    for row in byte_pairs.with_decoded(byte_pairs.with_tokens(docs, path), path).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    docs = _documents(spark, [*ODD_TEXTS, _sentence(3, 500)])
    for row in docs.withColumn("n", token_counts.token_count(docs, path)).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_token_counts_hold_with_few_states(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        definition = file.read()
    texts = ["".join(np.random.default_rng(i).choice(list("abcdefg"), 3000)) for i in range(3)] + ["plain words, again and again"]
    expected = token_counts.TokenCounter(definition).count(texts)
    monkeypatch.setattr(token_counts, "MOST_STATES", 100)
    counter = token_counts.TokenCounter(definition)
    assert counter.count(texts).tolist() == expected.tolist()
    assert len(counter.transducer.arcs) <= 102


def test_measures_of_small_texts():
    by_name = lambda text: dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), measure(text)))
    assert by_name("a b c d e x a b c d e\n# é\n# é\n") == {
        "n_words": 15, "word_chars": 15, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 10}
    assert by_name("a a a a a a")["n_repeat_words"] == 6
    assert by_name(" \n")["n_words"] == 0


def _rated(spark, good=60, bad=20):
    texts = [" ".join(f"{w}." if i % 9 == 8 else w for i, w in enumerate(_sentence(i, 80).split())) for i in range(good)]
    texts += [" ".join(w + "###" for w in _sentence(900 + i, 80).split()) for i in range(bad)]
    docs = _documents(spark, [*texts, None, "short"])
    return docs.select("doc_id", measured(docs).alias("m")).select("doc_id", "m.*").cache(), good, bad


def test_rules_reject_decorated_texts_and_keep_clean_ones(spark):
    measures, good, bad = _rated(spark)
    kept = {r.doc_id for r in quality_rules.judged(measures).where("kept").collect()}
    assert kept == set(range(good))
    assert quality_rules.judged(measures.limit(0)).count() == 0


def test_classifier_tells_held_out_texts_apart(spark):
    measures, good, bad = _rated(spark)
    labels = spark.createDataFrame([(i, int(i < good)) for i in range(0, good + bad, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.scored(measures, labels).collect()}
    odd = range(1, good + bad, 2)
    assert np.mean([(scores[i] >= 0.3) == (i < good) for i in odd]) >= 0.9
    assert all(0 <= s <= 1 for s in scores.values())


def test_classifier_learns_from_good_examples_alone(spark):
    measures, good, bad = _rated(spark)
    labels = spark.createDataFrame([(i, 1) for i in range(0, good, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.scored(measures, labels).collect()}
    assert np.mean([scores[i] >= 0.3 for i in range(1, good, 2)]) >= 0.9
    assert np.mean([scores[i] < 0.3 for i in range(good, good + bad)]) >= 0.9


def test_risks_are_means_over_all_rows(spark):
    rng = np.random.default_rng(3)
    x, positive, weights = rng.normal(size=(50, 2)), rng.random(50) < 0.3, np.array([0.5, -1.0, 0.2])
    rows = spark.createDataFrame([(bool(p), *map(float, r)) for p, r in zip(positive, x)], "positive boolean, x0 double, x1 double").repartition(5)
    for side, (loss, slope, curve, row) in quality_classifier.mean_risks(rows, weights).items():
        own = np.column_stack([x, np.ones(50)])[positive == side]
        chance = 1 / (1 + np.exp(-own @ weights))
        assert np.isclose(loss, -np.log(1 - chance).mean())
        assert np.allclose(slope, (own * chance[:, None]).mean(axis=0)) and np.allclose(row, own.mean(axis=0))
        assert np.allclose(curve, np.mean([c * (1 - c) * np.outer(r, r) for c, r in zip(chance, own)], axis=0))


def test_classifier_takes_odd_labels_and_tables(spark):
    measures, good, bad = _rated(spark)
    named = measures.withColumns({name: F.lit("own") for name in ("known", "labelled", "quality", "positive", "x0", "score")})
    labels = [(i, int(i < good)) for i in range(good + bad)] * 2 + [(None, 1), (None, 0), (0, 0), (1, None), (10**9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality_classifier.scored(named.union(named.where("doc_id < 3")), labels).collect()
    assert len(rows) == good + bad + 5 and all(r.known == r.quality == r.x0 == "own" and 0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.3) == (r.doc_id < good) for r in rows if r.doc_id < good + bad]) >= 0.9
    assert {r.score for r in quality_classifier.scored(measures, labels.where("quality = 0")).collect()} == {0.5}
    assert quality_classifier.scored(measures.limit(0), labels).count() == 0


def test_personal_data_and_revealing_words(spark):
    mail = "jo.doe+x@mail.example.org"
    texts = [f"{_sentence(i)} write {mail} about Zanzibarite or {_sentence(50 + i)}" for i in range(4)]
    texts += [_sentence(100 + i) for i in range(30)]
    texts += ["ip 1.2.3.4 1.2.3.999 é card 4111 1111 1111 1111 no 4111 1111 1111 1112 tel +1 (555) 010-9999 +12", "a@b.c_d@e.f", None, ""]
    got = personal_data.with_personal_data(_documents(spark, texts).withColumn("ip", F.lit("clash"))).withColumn(
        "clean", spans.replaced(F.col("text"), F.col("private"))).collect()
    rows = {r.doc_id: r for r in got}
    assert len(got) == len(texts)
    assert "Zanzibarite" not in rows[0].clean and mail not in rows[0].clean and "<EMAIL>" in rows[0].clean
    assert all(rows[i].clean == texts[i] for i in range(4, 34))
    assert rows[34].clean == "ip <IP> 1.2.3.999 é card <CARD> no 4111 1111 1111 1112 tel <PHONE> +12"
    assert [(s.start, s.end) for s in rows[35].email] == [(0, 5), (5, 11)]
    assert rows[36].private == [] and rows[37].private == []


def test_revealing_words_of_any_length_and_script(spark):
    names = ["Kim", "李明", "user4711", "हिन्दी", "İpek"]
    texts = [f"{_sentence(i)} an {name} 10.0.0.{k} an {_sentence(50 + i)}" for k, name in enumerate(names) for i in range(4 * k, 4 * k + 4)]
    texts += [f"{_sentence(100 + i)} an user" for i in range(30)] + [f"{_sentence(i)} 7 +1 555 010 9999王芳 {_sentence(i + 1)}" for i in range(200, 204)]
    clean = [r.clean for r in personal_data.with_personal_data(_documents(spark, texts)).orderBy("doc_id").select(
        spans.replaced(F.col("text"), F.col("private")).alias("clean")).collect()]
    assert clean[:20] == [texts[i].replace(names[i // 4], "<TERM>").replace(f"10.0.0.{i // 4}", "<IP>") for i in range(20)]
    assert clean[20:50] == texts[20:50]
    assert all("<PHONE><TERM> " in c for c in clean[50:])


def test_revealing_words_at_the_ends_of_texts(spark):
    mail = "jo@mail.example.org"
    texts = [f"Zanzibarite {mail}" + " -" * 50 + _sentence(i) for i in range(3)] + [_sentence(i) + " -" * 50 + f" {mail} Quillonia" for i in range(3, 6)]
    cut = "x" * 75
    texts += [f"{_sentence(i)} {i}{cut} abcde {mail} abcde {cut}{i} {_sentence(i + 9)}" for i in range(10, 13)] + [_sentence(i) for i in range(30, 60)]
    found = personal_data.with_personal_data(_documents(spark, texts)).orderBy("doc_id").collect()
    words = [{s.value for s in r.term} for r in found]
    assert words == [{"Zanzibarite"}] * 3 + [{"Quillonia"}] * 3 + [{"abcde"}] * 3 + [set()] * 30


def test_secrets_of_known_and_unknown_form(spark):
    rng = np.random.default_rng(5)
    key = lambda n, chars: "".join(rng.choice(list(chars), n))
    texts = [f'{_sentence(i)} token = "{key(40, "0123456789abcdef")}" {_sentence(50 + i)} common{i}identifier{i * 7}name{i * 13}x' for i in range(60)]
    texts += [f"see {key(31, '0123456789abcdef')} there", "password: short", None, ""]
    rows = {r.doc_id: r for r in secrets.with_secrets(_documents(spark, texts)).collect()}
    assert all(len(rows[i].assign) == 1 and len(rows[i].hex) == 1 and not rows[i].random for i in range(60))
    assert [texts[60][s.start:s.end] for s in rows[60].random] == [texts[60][4:-6]]
    assert not rows[61].secret and not rows[62].secret and not rows[63].secret


def test_short_random_strings_are_secrets_and_new_ordinary_words_are_not(spark):
    rng = np.random.default_rng(0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda n, chars: "".join(rng.choice(list(chars), n))
    first = ["inter", "counter", "under", "over", "trans", "super", "micro", "electro", "photo", "multi", "pseudo", "hyper"]
    last = ["nationalisation", "revolutionary", "representation", "productivity", "responsibility", "characteristic",
            "communication", "determination", "consideration", "transformation", "establishment", "configuration"]
    ends = ["", "s", "_name", "Count", "-index", "/2024-10-31", "_20250117", "Id=1500", "=true", "_v2"]
    words = [w + e for a in first for b in last for e in ends for w in (a + b, (a + b).capitalize())]
    rng.shuffle(words)
    learnt, held_out = words[:2600], words[2600:] + [w.upper() for w in words[2600:]]
    texts = [f"secret: {key(40, letters + '0123456789')} {' '.join(learnt[i::200])}" for i in range(200)]
    random = [key(n, chars) for n in (12, 16, 19) for chars in (letters, letters + "0123456789") for _ in range(4)]
    table = _documents(spark, texts + random)
    gains = secrets.transition_gains(secrets.with_known_secrets(table))
    rows = secrets.with_secrets(table).orderBy("doc_id").collect()
    assert not any(r.random for r in rows[:200])
    assert sum(len(r.random) for r in rows[200:]) >= 20
    score = lambda w: sum(gains[secrets.ALPHABET.index(a), secrets.ALPHABET.index(b)] for a, b in zip(w, w[1:]))
    assert [w for w in held_out if score(w) > secrets.MARGIN] == []


def test_benchmark_passages_equal_brute_force(spark):
    items = {1: _sentence(1, 30), 2: _sentence(2, 10), 3: _sentence(3, 3), 10: _sentence(1, 30), 5: None, 6: "..."}
    words = lambda t: re.findall(benchmark_overlap.WORD, (t or "").lower())
    first = items[1].split()
    texts = [_sentence(9, 60), "x " + items[1].upper() + " y", " ".join(first[5:15]), " ".join(first[5:14]), items[2] + "-" + items[2],
             f"a {items[3]}, b", None, "", " ".join(first[:12] + first[3:20])]
    texts += [texts[1]]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for row in benchmark_overlap.with_overlap(_documents(spark, texts), table).collect():
        own, hit, found = words(row.text), set(), set()
        for item, text in items.items():
            passage = words(text)
            n = min(10, len(passage))
            windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(own)):
                if n and tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(found)), row.doc_id


def test_distrust_and_trust_reach_linked_hosts(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    pages = [(1, "http://Good.org/a?b", link("friend.net")), (2, "http://bad.com/de/", ""), (3, "http://spam.net/", link("bad.com")),
             (4, "http://friend.net/x", None), (5, "http://alone.net", ""), (6, None, None), (7, "no address", "")]
    rules = [("org", "/", "allow"), ("com", "/de/", "block"), ("good.org", "/ab", "block")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit("clash")).withColumn("fits", F.lit("kept"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judged(table, rules).collect()}
    assert rows == {1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/", "com/de/", "block"), 3: ("spam.net", "/", None, "block"),
                    4: ("friend.net", "/x", None, "allow"), 5: ("alone.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_ranks_equal_a_power_iteration(spark):
    links = [("a", "b", 1), ("b", "c", 2), ("b", "a", 1), ("c", "a", 1), ("d", "c", 1), ("c", "e", 3)]
    seeds = [("trust", "a", 3), ("distrust", "e", 1)]
    found = host_trust.spread(spark.createDataFrame(links, "source string, target string, links long"),
                              spark.createDataFrame(seeds, "kind string, host string, weight long")).collect()
    hosts = "abcde"
    for kind, start, weight in (("trust", 0, 0.75), ("distrust", 4, 0.25)):
        step = np.zeros((5, 5))
        for source, target, n in links:
            a, b = hosts.index(source), hosts.index(target)
            step[(b, a) if kind == "trust" else (a, b)] = n
        step /= np.maximum(step.sum(axis=0), 1)
        seed = np.eye(5)[start] * weight
        expected = np.linalg.solve(np.eye(5) - 0.85 * step, 0.15 * seed)
        got = {r.host: r[kind] for r in found}
        assert np.allclose([got.get(h, 0.0) for h in hosts], expected, atol=0.1 * weight)


def test_hosts_lead_to_the_domain_above_them(spark):
    hosts = ["www.bad.com", "bad.com", "a.b.shop.net", "shop.co.uk", "www.bad.com"]
    table = spark.createDataFrame([(f"http://{h}/{i}", "", h) for i, h in enumerate(hosts)], "url string, html string, host string")
    links = {(r.source, r.target): r.links for r in host_trust.host_links(table).collect()}
    assert links == {("www.bad.com", "bad.com"): 2, ("a.b.shop.net", "b.shop.net"): 1}
    verdicts = {r.url: r.verdict for r in host_trust.judged(table, [("bad.com", "/1", "block")]).collect()}
    assert [verdicts[f"http://{h}/{i}"] for i, h in enumerate(hosts)] == ["block", "block", "allow", "allow", "block"]


def test_shards_stay_within_their_limit(spark, scratch):
    docs = _documents(spark, ["x" * (i % 90) for i in range(3000)] + ["y" * 5000, None])
    rows = shards.write_shards(docs, f"{scratch}/shards", 1000).collect()
    sizes, members = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert len(rows) == 3002 and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert all(size <= 1000 or members[shard] == 1 for shard, size in sizes.items())
    assert not any(a != b and a.startswith(b) for a in sizes for b in sizes)
    assert spark.read.parquet(f"{scratch}/shards").count() == 3002
