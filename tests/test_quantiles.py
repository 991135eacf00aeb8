"""Approximate delay quantiles: each value must be one of the day's delays and
its rank must lie within 0.01 n of q n."""

from __future__ import annotations

import bisect

import pytest

from conftest import data_dir, duck
from paysentry.plans import batch_jobs as B
from paysentry.plans.reference_sql import load

DELAYS_SQL = """
SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day,
       (epoch_us(broker_time) - epoch_us(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))) / 1000000.0 AS d
FROM alerts
WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_delay_quantiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    delays = duck(folder, "WITH alerts AS (" + load("decoded_alerts") + ")" + DELAYS_SQL)
    by_day = {d: sorted(g["d"].tolist()) for d, g in delays.groupby(delays["day"].dt.date)}
    rows = B.alert_delay_quantiles(spark, folder).collect()
    assert {r.day for r in rows} == set(by_day)
    for r in rows:
        values = by_day[r.day]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            assert hi > lo, (r.day, q, v)
            # Some 1-based rank of v (among ties) lies within 0.01 n of q n.
            assert lo + 1 <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (r.day, q, v, lo, hi, n)
