"""Turns raw documents into token sequences for language-model training.

Each stage takes the documents that the one before kept and decides by its own
operator: reject poor text, keep one of each group of near copies, drop texts that
hold benchmark passages, take personal data out, encode. Every stage but the last
returns the columns of ``documents``. Stages run on any table with ``doc_id`` and
``text``; other columns pass through unless named otherwise. Rows with a NULL or
empty text fail the first stage. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import benchmark_overlap, byte_pairs, near_duplicates, personal_data, quality_rules, spans
from paysentry.llm.storage import broadcast_if_small, stored
from paysentry.llm.text_measures import measured


def _packed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in one column, so that no name clashes with new ones."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules judge more likely good than bad."""
    rows = stored(_packed(docs).select("document", measured(docs).alias("measures")).select("document", "measures.*"), "measured_documents")
    return quality_rules.judged(rows).where("kept").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies: that with the smallest id, and the first
    stored of several with this id. Rows are told apart by a number of their own, since
    ids may be shared or missing; a row without an id stays only if its group has none."""
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                              F.monotonically_increasing_id().alias("row")), "numbered_documents")
    rank = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = near_duplicates.near_duplicate_groups(rows.select(rank.alias("rank"), "document.text"), max_distance=2, shingle_words=3, key="rank")
    copies = stored(groups.where("rank != component_id").select("rank.row"), "near_copies")
    return rows.join(broadcast_if_small(copies, 1_000_000), "row", "left_anti").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage of 10 words with a benchmark item, nor hold a
    shorter item whole."""
    found = benchmark_overlap.with_overlap(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select("document.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with labels in place of personal data and revealing words, and
    ``n_chars``, where there is such a column, brought up to date."""
    found = personal_data.with_personal_data(_packed(docs)).select("document", spans.replaced(F.col("text"), F.col("private")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ids, the byte offsets where tokens end, and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.with_tokens(docs.select("doc_id", "text"), ranks).select(
        "doc_id", "token_ids", "token_ends", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("personal data", remove_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"after_{name.replace(' ', '_')}")
    return docs
