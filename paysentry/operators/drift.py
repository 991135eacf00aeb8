"""Feature drift between a reference population (training data) and a current
one (live traffic), measured by the population stability index.

Bins are deciles of the reference distribution (approximate quantiles, a
bounded list on the driver); both populations are counted per bin in one
aggregation each, so no row-level data leaves the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share given to an empty bin so that the logarithm stays finite.
EMPTY_SHARE = 1e-4


def _clean(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column).cast("double")
    return df.select(F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c).alias("_x")).where(
        F.col("_x").isNotNull())


def population_stability(reference: DataFrame, current: DataFrame, columns: list[str],
                         bins: int = 10, relative_error: float = 1e-3) -> DataFrame:
    """Per column and reference-quantile bin: both populations' shares and the
    bin's PSI term ``(current - reference) * ln(current / reference)``, with
    ``feature_psi`` the column's total. Missing and non-finite values are left
    out of both populations."""
    spark = reference.sparkSession
    parts = []
    for column in columns:
        ref = _clean(reference, column)
        cur = _clean(current, column)
        cuts = sorted(set(ref.approxQuantile("_x", [i / bins for i in range(1, bins)], relative_error)))
        splits = [-math.inf, *cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_x", outputCol="_bin")
        edges = spark.createDataFrame([(i, splits[i], splits[i + 1]) for i in range(len(splits) - 1)],
                                      "bin int, lower double, upper double")

        def shares(df: DataFrame, name: str) -> DataFrame:
            counted = bucketizer.transform(df).groupBy(F.col("_bin").cast("int").alias("bin")).count()
            # At most ``bins`` rows: a single unpartitioned window is cheap here.
            total = F.sum("count").over(Window.partitionBy())
            return counted.select("bin", (F.col("count") / total).alias(name))

        joined = (edges.join(shares(ref, "reference_share"), "bin", "left")
                  .join(shares(cur, "current_share"), "bin", "left")
                  .fillna(0.0, ["reference_share", "current_share"]))
        r = F.greatest(F.col("reference_share"), F.lit(EMPTY_SHARE))
        c = F.greatest(F.col("current_share"), F.lit(EMPTY_SHARE))
        parts.append(joined.select(F.lit(column).alias("feature"), "bin", "lower", "upper", "reference_share",
                                   "current_share", ((c - r) * F.log(c / r)).alias("psi")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("feature_psi", F.sum("psi").over(Window.partitionBy("feature")))
