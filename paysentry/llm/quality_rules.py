"""Quality rules as weak supervision.

Each rule votes that a text is good (1) or bad (-1), or abstains (0). How far each
rule can be trusted is not set by hand: expectation-maximisation estimates the
accuracies from how the rules agree over all texts that fixed bounds on length
and repetition leave open. A text is kept by its posterior probability of being
good, not by passing every rule.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts with fewer words are rejected whatever the rules say.
LEAST_WORDS = 10
#: Shorter texts may hold little but a name or a number, so shares of marks tell nothing.
TELLING_WORDS = 40
#: Percentage of words in repeated windows above which a text is rejected.
MOST_REPEATED = 20
#: How much the starting beliefs about the rules count beside the texts.
START_WEIGHT = 0.02


def _share(part: str, whole: str | Column) -> Column:
    return F.col(part) / F.greatest(F.col(whole) if isinstance(whole, str) else whole, F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, as columns over the measures of a text. Between the bounds of
    good and bad, and on texts too short to tell, a rule abstains."""
    symbols, repeats = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    capitals = _share("n_capitals", F.col("n_capitals") + F.col("n_small"))
    length, ends = _share("word_chars", "n_words"), _share("n_sentence_ends", "n_words")
    lines, digits = _share("n_dup_lines", "n_lines"), _share("n_digits", "word_chars")
    marks = _share("n_marks", "word_chars")
    long_enough = F.col("n_words") >= LEAST_WORDS
    return {
        "few_symbols": _vote(symbols < 0.05, symbols > 0.2),
        "mostly_letters": _vote(marks < 0.06, (marks > 0.08) & (F.col("n_words") >= TELLING_WORDS)),
        "few_capitals": _vote(capitals < 0.2, capitals > 0.5),
        "own_lines": _vote((lines == 0) & (F.col("n_lines") > 3), lines > 0.3),
        "no_repeats": _vote((repeats < 0.05) & long_enough, repeats > 0.2),
        "usual_word_length": _vote(length.between(3, 10) & long_enough, (length < 2) | (length > 15)),
        "sentences": _vote(ends.between(0.02, 0.35) & long_enough, (F.col("n_words") >= TELLING_WORDS) & ((ends > 0.6) | (ends < 0.002))),
        "few_digits": _vote((digits < 0.05) & long_enough, digits > 0.3),
    }


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """The share of good texts, and how likely each rule casts each vote on a good
    and on a bad text: an array by rule, class (bad, good) and vote (-1, 0, 1).

    ``patterns`` holds one row per distinct combination of votes, ``counts`` how
    many texts have it. Starts from rules that are right four times in five when
    they vote. A rule that votes alike on both classes ends up without weight.
    """
    rules, total = patterns.shape[1], counts.sum()
    start = np.tile([[0.6, 0.25, 0.15], [0.15, 0.25, 0.6]], (rules, 1, 1))
    good, chances = 0.7, start
    cast = patterns[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds if total else 0):
        posterior = 1 / (1 + np.exp(-_log_odds(patterns, good, chances)))
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        seen = np.einsum("cp,prv->rcv", weights, cast) + START_WEIGHT * total * start
        chances = seen / seen.sum(axis=2, keepdims=True)
        good = float(np.clip(counts @ posterior / total, 0.05, 0.95))
    return good, chances


def _log_odds(patterns: np.ndarray, good: float, chances: np.ndarray) -> np.ndarray:
    gains = np.log(chances[:, 1] / chances[:, 0])
    return np.log(good / (1 - good)) + np.take_along_axis(gains, patterns.T + 1, axis=1).sum(axis=0)


def judged(measures: DataFrame, least_probability: float = 0.5, rules: dict[str, Column] | None = None) -> DataFrame:
    """``measures`` with ``base_failed``, ``good_probability`` and ``kept``.

    ``measures`` has the columns of ``text_measures.MEASURES``, must be stored
    (it is read twice) and may have others. The driver gets one row for each
    combination of votes, at most 3 to the power of the number of rules.
    Texts that are empty or NULL have no words and are rejected.
    """
    rules = rules or votes()
    names: Sequence[str] = list(rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    patterns = measures.where(~failed).groupBy(*[v.alias(n) for n, v in rules.items()]).agg(F.count("*").alias("texts")).collect()
    good, chances = estimate_rules(np.array([[row[n] for n in names] for row in patterns], int).reshape(-1, len(names)),
                                   np.array([row["texts"] for row in patterns], dtype=float))
    log_odds = F.lit(float(np.log(good / (1 - good))))
    for name, (bad, abstained, for_good) in zip(names, np.log(chances[:, 1] / chances[:, 0]).tolist()):
        log_odds = log_odds + F.when(rules[name] < 0, bad).when(rules[name] > 0, for_good).otherwise(abstained)
    return (measures.withColumn("base_failed", failed)
            .withColumn("good_probability", 1 / (1 + F.exp(-log_odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least_probability)))
