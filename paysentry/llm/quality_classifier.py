"""A quality classifier from trusted positives and unlabelled texts.

A logistic model minimises the non-negative unbiased risk of positive-unlabelled
learning: texts known to be good count as positives, any text stands for the
mixture, and the estimated share of good texts (the class prior) tells how much of
the mixture to take away again. Labels of bad texts serve only to estimate that share;
without any, it is estimated from the positives and the mixture.

Every step of the fit sums losses and slopes over all rows on Spark. A task sends back
one row of sums for each side, so neither side is sampled and no texts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import stored


def features() -> list[Column]:
    """Model inputs over the measures of a text, all finite for any text."""
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    words, letters = F.col("n_words"), F.col("n_capitals") + F.col("n_small")
    shares = [share("n_symbols", words), share("n_capitals", letters), share("n_dup_lines", F.col("n_lines")),
              share("n_repeat_words", words), share("n_sentence_ends", words), share("n_digits", F.col("word_chars"))]
    return [*(F.log(s + 0.02) for s in shares), *shares, share("word_chars", words), F.log1p(words)]


def risk_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over the rows of ``x``, in one array: their number, the sum of their losses as
    negatives, its slope and its curvature by ``weights``, and the sum of the rows."""
    x = np.column_stack([x, np.ones(len(x))])
    scores = x @ weights
    chance = 1 / (1 + np.exp(-np.clip(scores, -40, 40)))
    return np.concatenate([[len(x), np.logaddexp(0, scores).sum()], x.T @ chance,
                           ((x.T * (chance * (1 - chance))) @ x).ravel(), x.sum(axis=0)])


def mean_risks(rows: DataFrame, weights: np.ndarray) -> dict[bool, tuple]:
    """For the positives (True) and the mixture (False) among ``rows`` (``positive`` and
    the inputs): mean loss as negatives, its slope, its curvature and the mean row."""
    size = len(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            positive, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack(columns)
            for side in np.unique(positive):
                totals[bool(side)] = totals.get(bool(side), 0) + risk_sums(x[positive == side], weights)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.bool_()), pa.array([t.tolist() for t in totals.values()], pa.list_(pa.float64()))],
                                         names=["positive", "sums"])

    parts = rows.mapInArrow(sums, "positive boolean, sums array<double>").select("positive", F.posexplode("sums").alias("at", "part"))
    found = parts.groupBy("positive", "at").agg(F.sum("part").alias("total")).orderBy("positive", "at").collect()
    means = {}
    for side in (True, False):
        count, *totals = [r.total for r in found if r.positive == side]
        loss, slope, curve, row = np.split(np.array(totals) / count, [1, 1 + size, 1 + size + size * size])
        means[side] = float(loss[0]), slope, curve.reshape(size, size), row
    return means


def fit(rows: DataFrame, inputs: int, counted: float, taken_back: float, penalty: float = 0.01, tolerance: float = 1e-5) -> np.ndarray:
    """Weights of the logistic model, the constant last, by Newton's method.

    The risk is ``counted * positive loss + (mixture loss as negatives - taken_back *
    positive loss as negatives)``. With the class prior for both numbers it is the
    unbiased risk, which is convex for this loss. The part in brackets estimates a loss
    and so can't be negative: below zero the model would learn single positives as
    negatives. A step that goes there is halved until it doesn't, and is the last one. A
    step that raises the risk is halved too. Else the fit ends when steps gain less than
    ``tolerance``.
    """

    def state(weights):
        means = mean_risks(rows, weights)
        (good_loss, good_slope, good_curve, good_row), (loss, slope, curve, _) = means[True], means[False]
        rest, negative_part = counted - taken_back, loss - taken_back * good_loss
        # The loss as a positive is the loss as a negative less the score.
        risk = loss + rest * good_loss - counted * good_row @ weights + penalty / 2 * weights @ weights
        return (risk, negative_part, slope + rest * good_slope - counted * good_row + penalty * weights,
                curve + rest * good_curve + penalty * np.eye(len(weights)))

    weights = np.zeros(inputs + 1)
    risk, _, slope, curve = state(weights)
    step, at_bound = -np.linalg.solve(curve, slope), False
    while -slope @ step > tolerance:
        new = state(weights + step)
        if new[0] > risk or new[1] < 0:
            step, at_bound = step / 2, at_bound or new[1] < 0
            continue
        if at_bound:
            return weights + step
        weights, (risk, _, slope, curve) = weights + step, new
        step = -np.linalg.solve(curve, slope)
    return weights


def linear(names: list[str], weights: np.ndarray) -> Column:
    return sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(float(weights[-1])))


def estimated_prior(rows: DataFrame, names: list[str]) -> float:
    """The share of good texts in the mixture, without any bad example.

    Good texts are that share of the mixture everywhere, so in no region can the mixture
    be rarer than the share times the positives. Regions are the best-scored parts of the
    positives by a model that only tells them from the mixture; the tightest one counts.
    """
    marked = rows.select("positive", linear(names, fit(rows, len(names), 1.0, 0.0)).alias("s"))
    from_top = marked.where("positive").agg(F.percentile_approx("s", [i / 20 for i in range(17)], 10_000)).first()[0]
    above = {r[0]: np.array(r[1:]) for r in marked.groupBy("positive").agg(*[F.avg((F.col("s") >= t).cast("int")) for t in from_top]).collect()}
    return float(np.clip((above[False] / above[True]).min(), 0.01, 0.99))


def scored(measures: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``measures`` with ``score``, the probability that a text is good.

    ``measures`` has ``key`` and the columns of ``text_measures.MEASURES`` and must
    be stored; a column ``score`` is replaced. ``labels`` has ``key`` and ``quality``
    (1 good, 0 bad, NULL unknown), only of rows that may be learnt from. Rows with a NULL
    key are never labelled; a key labelled both good and bad is no positive. All rows of
    ``measures`` are the mixture. Without any positive the score is 0.5 for all.
    """
    names = [f"x{i}" for i in range(len(features()))]
    inputs = [c.alias(n) for c, n in zip(features(), names)]
    known = labels.where("quality IS NOT NULL").groupBy(F.col(key).alias("labelled")).agg(F.avg("quality").alias("quality"))
    labelled = stored(measures.select(F.col(key).alias("labelled"), *inputs).join(known, "labelled"), "labelled_measures")
    share, fewest, most = labelled.agg(F.avg("quality"), F.min("quality"), F.max("quality")).first()
    if most != 1:
        return measures.withColumn("score", F.lit(0.5))
    over_all = measures.agg(*[F.avg(c) for c in features()], *[F.stddev_pop(c) for c in features()]).first()
    centre, spread = np.array(over_all, float).reshape(2, -1)
    spread = spread + 1e-6
    scaled = [((F.col(n) - float(c)) / float(s)).alias(n) for n, c, s in zip(names, centre, spread)]
    rows = stored(measures.select(F.lit(False).alias("positive"), *inputs).union(
        labelled.where("quality = 1").select(F.lit(True), *names)).select("positive", *scaled), "classifier_rows")
    prior = float(np.clip(share, 0.01, 0.99)) if fewest < 1 else estimated_prior(rows, names)
    weights = fit(rows, len(names), prior, prior)
    own = np.append(weights[:-1] / spread, weights[-1] - (weights[:-1] * centre / spread).sum())
    log_odds = sum((c * float(w) for c, w in zip(features(), own)), F.lit(float(own[-1])))
    return measures.withColumn("score", 1 / (1 + F.exp(-log_odds)))
