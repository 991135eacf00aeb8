"""Population stability on small made-up populations."""

from __future__ import annotations

import math

from paysentry.operators.drift import population_stability


def test_identical_populations_have_zero_psi(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1000)], "x double")
    rows = population_stability(df, df, ["x"]).collect()
    assert len(rows) == 10
    assert all(math.isclose(r.reference_share, r.current_share) for r in rows)
    assert abs(rows[0].feature_psi) < 1e-12


def test_shifted_population_and_brute_force(spark):
    ref = spark.createDataFrame([(float(i),) for i in range(100)] + [(None,), (float("nan"),)], "x double")
    cur = spark.createDataFrame([(float(i),) for i in range(50, 150)], "x double")
    rows = sorted(population_stability(ref, cur, ["x"], bins=4, relative_error=0.0).collect(), key=lambda r: r.bin)
    edges = [r.upper for r in rows[:-1]]
    want = 0.0
    for i, r in enumerate(rows):
        lo = -math.inf if i == 0 else edges[i - 1]
        hi = math.inf if i == len(rows) - 1 else edges[i]
        p = sum(1 for v in range(100) if lo <= v < hi) / 100
        q = sum(1 for v in range(50, 150) if lo <= v < hi) / 100
        assert math.isclose(r.reference_share, p) and math.isclose(r.current_share, q)
        p, q = max(p, 1e-4), max(q, 1e-4)
        want += (q - p) * math.log(q / p)
    assert math.isclose(rows[0].feature_psi, want, rel_tol=1e-9)
    assert want > 0.5
