"""Finds credentials in texts.

Known forms follow fixed patterns. Others are told from ordinary identifiers by two
Markov models of characters, one learnt from the secrets of known form and one from
ordinary long words: a string counts as random if the first explains it far better.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.spans import labelled, with_matches

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What is looked for: a value given to a telling name, access keys, long hexadecimal runs.
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}+", "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+"}
KINDS = list(PATTERNS)
#: Characters that the models know.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = "[A-Za-z0-9+/_=-]"
#: Runs of these characters that are learnt from and judged.
LONG_RUN = f"(?<!{RUN}){RUN}{{12,}}+"
#: Natural logarithm of how much likelier a string must be as a random one.
MARGIN = 10.0


def with_known_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns ``KINDS`` as ``spans.SPANS``. Assigned values have at
    least 8 characters; a match with a shorter one is dropped."""
    found = with_matches(df, text, PATTERNS, {"assign": F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))})
    return found.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8))


def transition_gains(found: DataFrame) -> np.ndarray:
    """For each pair of characters, by how much (in logarithms) random strings are
    likelier than ordinary words to go from the first to the second.

    ``found`` has ``text`` and the columns ``KINDS``. Every different string counts
    once, so copies don't sway the models. Ordinary words are learnt in capitals too,
    else a heading would look random. A string in the texts is itself among those
    learnt from, so one occurrence of each pair is not held for ordinary. The driver
    gets one row per pair.
    """
    known = F.concat(F.transform("assign", lambda s: F.regexp_extract(s["value"], ASSIGNMENT, 2)),
                     F.transform("access", lambda s: s["value"]), F.transform("hex", lambda s: s["value"]))
    random = found.select(F.explode_outer(known).alias("string"), F.lit(1).alias("random"))
    long_runs = F.regexp_extract_all("text", F.lit(LONG_RUN), F.lit(0))
    ordinary = found.select(F.explode_outer(long_runs).alias("string"), F.lit(0).alias("random"))
    strings = random.union(ordinary).where("string IS NOT NULL").groupBy("string").agg(F.max("random").alias("random"))
    strings = strings.union(strings.where("random = 0").select(F.upper("string"), "random"))
    pairs = strings.select("random", F.explode_outer(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("string") - 1, F.lit(1))), lambda i: F.substr("string", i, F.lit(2)))).alias("pair"))
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in pairs.where(F.col("pair").rlike(f"^{RUN}{{2}}$")).groupBy("random", "pair").count().collect():
        counts[row["random"], ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] = row["count"]
    counts[0] = np.maximum(counts[0] - 1, 0)
    if not counts[1].any():
        return np.full(counts.shape[1:], -1.0)
    chances = (counts + 0.5) / (counts + 0.5).sum(axis=2, keepdims=True)
    return np.log(chances[1] / chances[0])


def _gain(string: Column, gains: np.ndarray) -> Column:
    """The log-likelihood ratio of ``string``."""
    table = F.from_json(F.lit(json.dumps([round(g, 3) for g in gains.reshape(-1).tolist()])), "array<double>")
    place = lambda at: F.instr(F.lit(ALPHABET), F.substr(string, at, F.lit(1))) - 1
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))


def with_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns ``KINDS``, ``random`` (other random strings) and
    ``secret``, all of them as labelled spans. Columns of these names are replaced.
    NULL and empty texts have no spans; without any secret of known form to learn
    from, no string counts as random."""
    found = with_known_secrets(documents, text)
    gains = transition_gains(with_known_secrets(documents.select(F.col(text).alias("text"))))
    found = with_matches(found, text, {"random": LONG_RUN})
    known = F.concat(*[F.col(k) for k in KINDS])
    free = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = found.withColumn("random", F.filter("random", lambda s: free(s) & (_gain(s["value"], gains) > MARGIN)))
    return found.withColumn("secret", labelled([*KINDS, "random"]))
