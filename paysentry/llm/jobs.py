"""The operators of this package, applied to the tables of a data folder.

Every job is a function of ``(spark, data_dir)`` and reads whole tables. Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import (
    benchmark_overlap,
    byte_pairs,
    conversation_tree,
    exact_duplicates,
    host_trust,
    importance,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    secrets,
    shards,
    spans,
    token_counts,
)
from paysentry.llm.storage import stored
from paysentry.llm.text_measures import measured

#: Texts with more tokens don't fit one training sequence.
SEQUENCE_TOKENS = 1024
#: Documents whose key's checksum is divisible by this are held out of training.
FOLDS = 5

#: Which parts of the web to take and to leave: host, start of the path, verdict.
ADDRESS_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                 ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Bytes of text in a shard.
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies: texts whose
    fingerprints of 3-word shingles differ in at most 2 bits, directly or through
    other texts. To keep one text of each group, keep where the ids are equal."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), 2, 3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than a
    training sequence, to plan a token budget before anything is encoded."""
    documents = _table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(documents, _tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded for training and decoded again: digests of the token
    ids and of the decoded bytes, to compare encodings and prove the round trip."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.with_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.with_decoded(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every text, stored for further use."""
    return stored(documents.select("doc_id", measured(documents).alias("m")).select("doc_id", "m.*"), "text_measures")


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document and whether to keep it."""
    judged = quality_rules.judged(document_measures(_table(spark, data_dir, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good_probability")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text, learnt from the labels of
    four documents in five; the others are held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality_classifier.scored(document_measures(_table(spark, data_dir, "documents")), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl and keep each page: by the address rules, else by how much
    trust and distrust its host gets over links."""
    pages = host_trust.judged(_table(spark, data_dir, "pages"), ADDRESS_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or words that give it away, to see
    what would be removed before training."""
    found = personal_data.with_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(spans.written(spans.labelled(personal_data.KINDS)).cast("binary"), 256).alias("base_sha256"),
                        spans.written(F.col("private")).alias("spans"))


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of
    how many items, to keep test questions out of training."""
    found = benchmark_overlap.with_overlap(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, to remove and revoke them."""
    found = secrets.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    by_start = lambda labelled: F.array_sort(F.transform(labelled, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in secrets.KINDS],
                        F.sha2(spans.written(by_start(spans.labelled(secrets.KINDS))).cast("binary"), 256).alias("base_sha256"),
                        spans.written(by_start(F.col("secret"))).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document; no shard has more than 64 MiB of text."""
    return shards.with_shards(_table(spark, data_dir, "documents"), SHARD_BYTES)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and the one of each group that stays."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact_duplicates.with_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are spread more like those
    of the benchmark, to train on text close to the tasks."""
    return importance.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25)


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening of ``turns`` that conversations share or have alone, with what a
    cache of prefixes saves below it and a digest of the conversations that end there."""
    nodes, ends = conversation_tree.prefix_tree(turns, conversations)
    digests = conversation_tree.id_digests(ends).withColumnRenamed("node_conv_id", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
