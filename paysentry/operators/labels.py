"""Rule-based fraud labels.

The label is synthetic: a velocity rule and a high-value rule, each kept with a
seeded probability. Draws come from an MD5 hash of the seed, rule and
``tx_id``, so a label never depends on partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions import finite_amount, seeded_uniform

LABEL = "is_fraudulent_claim"


def velocity_spike(count_above: int = 3, ratio: float = 1.5, count_col: str = "user_tx_count_1h",
                   avg_col: str = "user_avg_amount_30d", amount_col: str = "amount") -> Column:
    """More than ``count_above`` payments in the hour **and** an amount above
    ``ratio`` times the 30-day average; both strict. NULL operands give false."""
    a = finite_amount(amount_col)
    rule = (F.col(count_col) > F.lit(count_above)) & (a > F.lit(ratio) * F.col(avg_col))
    return F.coalesce(rule, F.lit(False))


def high_value(amount_above: float = 3000.0, amount_col: str = "amount") -> Column:
    """An amount strictly above ``amount_above``; missing, NaN and infinite
    amounts give false."""
    return F.coalesce(finite_amount(amount_col) > F.lit(amount_above), F.lit(False))


def label_fraud(df: DataFrame, count_above: int = 3, ratio: float = 1.5, amount_above: float = 3000.0,
                velocity_noise: float = 0.15, outlier_noise: float = 0.4, seed: int = 42,
                id_col: str = "tx_id", out: str = LABEL) -> DataFrame:
    """Add the 0/1 label: 1 if the velocity rule fires and its draw exceeds
    ``velocity_noise``; otherwise 1 if the high-value rule fires and its own
    draw exceeds ``outlier_noise``; otherwise 0."""
    u1 = seeded_uniform(seed, "velocity", id_col)
    u2 = seeded_uniform(seed, "outlier", id_col)
    label = (F.when(velocity_spike(count_above, ratio) & (u1 > F.lit(velocity_noise)), F.lit(1))
             .when(high_value(amount_above) & (u2 > F.lit(outlier_noise)), F.lit(1))
             .otherwise(F.lit(0)).cast("int"))
    return df.withColumn(out, label)


FEATURE_COLUMNS = [
    "tx_id", "timestamp", "user_id", "amount", "merchant", "location", "received_at",
    "tx_timestamp", "user_tx_count_1h", "user_avg_amount_30d", LABEL,
]


def labelled_features(archive: DataFrame, rows_per_bucket: int | None = None, **rule_args) -> DataFrame:
    """The labelled feature table: one row per distinct ``tx_id`` with the
    archive columns, ``tx_timestamp``, both trailing features and the label."""
    from paysentry.operators.features import trailing_features
    from paysentry.operators.ordering import DEFAULT_ROWS_PER_BUCKET

    feats = trailing_features(archive, rows_per_bucket=rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)
    return label_fraud(feats, **rule_args).select(*FEATURE_COLUMNS)
