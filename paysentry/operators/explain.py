"""What each feature adds to a transaction's fraud probability."""

from __future__ import annotations

from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.operators.model import FEATURES, score_transactions


def feature_effects(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` (``tx_id`` and ``FEATURES``) with ``fraud_probability``, ``base_probability``
    (all features missing) and the Shapley value ``<feature>_effect`` of each feature.

    The effects say how much the probability changes when a feature is filled in, as a mean
    over all orders of filling them in, so they add up to the whole difference. Each row is
    scored once for every set of known features, which the model imputes as in training.
    A feature that is missing anyway has no effect.
    """
    size = len(FEATURES)
    sets = rows.withColumn("known", F.explode(F.sequence(F.lit(0), F.lit(2**size - 1))))
    masked = sets.select("tx_id", "known", *[
        F.when(F.col("known").bitwiseAND(F.lit(1 << i)) > 0, F.col(f)).alias(f) for i, f in enumerate(FEATURES)])
    scored = score_transactions(masked, model).groupBy("tx_id").agg(*[
        F.max(F.when(F.col("known") == known, F.col("fraud_probability"))).alias(f"p{known}") for known in range(2**size)])
    effects = {f"{feature}_effect": sum(((F.col(f"p{known | 1 << i}") - F.col(f"p{known}")) / F.lit(float(size * comb(size - 1, known.bit_count())))
                                        for known in range(2**size) if not known >> i & 1), F.lit(0.0)) for i, feature in enumerate(FEATURES)}
    found = scored.select("tx_id", F.col(f"p{2**size - 1}").alias("fraud_probability"), F.col("p0").alias("base_probability"),
                          *[effect.alias(name) for name, effect in effects.items()])
    return rows.select("tx_id", *FEATURES).join(found, "tx_id")
