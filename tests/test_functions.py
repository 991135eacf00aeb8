"""Column functions on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime

from paysentry import functions as PF
from paysentry.functions.columns import rounded_mean


def test_strict_event_time(spark):
    rows = [("2026-06-08 01:05:13",), ("bad",), ("2026-06-08T01:05:13",), ("2026-06-08 01:05:13.5",),
            ("2026-6-8 1:05:13",), ("2026-02-30 00:00:00",), ("",), (None,), ("1780000000",),
            (" 2026-06-08 01:05:13",), ("2024-02-29 23:59:59",), ("2026-06-08 01:05:13\n",), ("2026-06-08 24:00:00",)]
    df = spark.createDataFrame(rows, "t string").select(PF.strict_event_time("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == datetime.datetime(2026, 6, 8, 1, 5, 13)
    assert got[1:10] == [None] * 9
    assert got[10] == datetime.datetime(2024, 2, 29, 23, 59, 59)
    assert got[11:] == [None] * 2


def test_cents_and_rounded_mean(spark):
    df = spark.createDataFrame([(2.675,), (float("nan"),), (float("inf"),), (None,), (-0.07,)], "a double")
    assert [r.c for r in df.select(PF.amount_cents("a").alias("c")).collect()] == [268, None, None, None, -7]
    means = spark.createDataFrame([(2001, 2), (-2001, 2), (5, 0), (20, 3), (-20, 3)], "s long, n long")
    got = [r.m for r in means.select(rounded_mean("s", "n").alias("m")).collect()]
    # 1000.5 cents rounds away from zero; 6.67 cents rounds to 7.
    assert got == [10.01, -10.01, None, 0.07, -0.07]


def test_proxy_average_half_even_on_magnitude(spark):
    # 0.95 x 0.10 = 0.095 -> 0.10 (9.5 cents, half to even gives 10);
    # 0.95 x 0.30 = 0.285 -> 0.28 (28.5 cents, even is 28); sign restored.
    df = spark.createDataFrame([(0.10,), (0.30,), (-0.30,), (100.0,), (None,), (float("nan"),)], "a double")
    got = [r.p for r in df.select(PF.proxy_average("a").alias("p")).collect()]
    assert got == [0.1, 0.28, -0.28, 95.0, None, None]


def test_standin_score_and_risk_percent(spark):
    df = spark.createDataFrame([(12345.30,), (3000.0,), (3000.01,), (12.35,), (None,)], "a double")
    rows = df.select(PF.standin_probability("a").alias("p"), PF.risk_percent("a").alias("r")).collect()
    assert rows[0].p == 1.0 and rows[0].r == 100.0
    assert rows[1].p == 0.5 and rows[1].r == 50.0
    assert rows[2].p > 0.5
    # 1235 cents / 6000 = 0.205833 -> 0.21
    assert rows[3].r == 0.21
    assert rows[4].p is None and rows[4].r is None
    # 30 cents / 6000 = 0.005 exactly: half up gives 0.01 (half to even would give 0.00).
    half = spark.createDataFrame([(0.30,), (-0.30,)], "a double")
    assert [r.r for r in half.select(PF.risk_percent("a").alias("r")).collect()] == [0.01, -0.01]


def test_risk_levels(spark):
    df = spark.createDataFrame([(0.95,), (0.9,), (0.51,), (0.5,), (None,), (float("nan"),)], "p double")
    got = [r.l for r in df.select(PF.risk_level("p").alias("l")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", "LOW"]


def test_display_text(spark):
    df = spark.createDataFrame([(6976.9, 96.2, 0.962), (0.0, 0.0, 1.0), (1234567.5, 85.144, 0.85144)],
                               "amount double, pct double, p double")
    rows = df.select(PF.money_text("amount").alias("m"), PF.percent_text("pct").alias("t"),
                     PF.shortest_percent_text("p").alias("s")).collect()
    assert [r.m for r in rows] == ["$6,976.90", "$0.00", "$1,234,567.50"]
    assert [r.t for r in rows] == ["96.20%", "0.00%", "85.14%"]
    assert [r.s for r in rows] == ["96.2%", "100.0%", "85.14%"]


def test_seeded_uniform_is_repeatable(spark):
    df = spark.range(1, 6).withColumnRenamed("id", "tx_id")
    a = [r.u for r in df.select(PF.seeded_uniform(42, "velocity", "tx_id").alias("u")).collect()]
    b = [r.u for r in df.repartition(3).orderBy("tx_id").select(
        PF.seeded_uniform(42, "velocity", "tx_id").alias("u")).collect()]
    assert a == b and all(0 <= u < 1 for u in a)
