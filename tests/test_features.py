"""Trailing frames and rules on a small made-up table with every edge case."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from paysentry.operators.features import location_variance, merchant_diversity, spend_velocity, trailing_features
from paysentry.operators.labels import high_value, velocity_spike
from paysentry.operators.ordering import ROWS_PER_TASK, spread_by_bucket

# Made-up transactions: (tx_id, timestamp, user, amount), then the expected
# hourly count, 30-day average, velocity rule and high-value rule.
ROWS = [
    (1, "2026-01-01 00:00:00", "A", 100.00, 1, 100.00, False, False),   # a row counts itself
    (2, "2026-01-01 00:30:00", "A", 100.00, 2, 100.00, False, False),
    (3, "2026-01-01 01:00:00", "A", 100.00, 4, 300.00, False, False),   # row 1 on the edge, peer row 4
    (4, "2026-01-01 01:00:00", "A", 900.00, 4, 300.00, True, False),    # velocity fires
    (5, "2026-01-01 01:00:01", "A", None, 3, 300.00, False, False),     # row 1 has left; NULL not counted
    (6, "2026-01-31 00:00:00", "A", 3000.00, 1, 840.00, False, False),  # 30-day edge inclusive; P4 strict
    (7, "2026-01-31 00:00:01", "A", 3000.01, 2, 1420.00, False, True),  # row 1 left the 30-day frame
    (8, "2026-01-01 00:00:00", "B", 10.00, 1, 10.00, False, False),     # users are independent
    (9, "2026-01-01 00:00:01", "B", 10.01, 2, 10.01, False, False),     # exact half up in cents
    (10, "bad", "B", 5.00, 2, 6.00, False, False),                      # untimed rows share a frame
    (11, None, "B", 7.00, 2, 6.00, False, False),
    (12, "2026-01-01 00:00:00", None, None, 0, None, False, False),     # no division by zero
    (13, "2026-01-01 00:00:00", "C", float("nan"), 0, None, False, False),  # NaN counts as missing
]


def _archive(spark, rows=ROWS):
    data = [(r[0], r[1], r[2], r[3], "m", "loc", None) for r in rows]
    df = spark.createDataFrame(data, "tx_id long, timestamp string, user_id string, amount double, "
                                     "merchant string, location string, received_at timestamp")
    # A replayed copy must not change anything.
    return df.unionByName(df.where("tx_id = 3"))


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 1])
def test_trailing_frames_and_rules(spark, rows_per_bucket):
    feats = trailing_features(_archive(spark), rows_per_bucket=rows_per_bucket)
    got = {r.tx_id: r for r in feats.select(
        "tx_id", "user_tx_count_1h", "user_avg_amount_30d",
        velocity_spike().alias("p3"), high_value().alias("p4")).collect()}
    assert len(got) == len(ROWS)
    for tx_id, _, _, _, count, avg, p3, p4 in ROWS:
        r = got[tx_id]
        assert (r.user_tx_count_1h, r.user_avg_amount_30d, r.p3, r.p4) == (count, avg, p3, p4), tx_id


def _brute(rows, key, seconds, fn):
    """Brute force over all pairs of a user's rows (fine for a dozen rows)."""
    import datetime
    out = {}
    parse = {}
    for r in rows:
        try:
            parse[r[0]] = datetime.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S").timestamp() if r[1] else None
        except ValueError:
            parse[r[0]] = None
    for r in rows:
        t = parse[r[0]]
        if t is None:
            frame = [s for s in rows if s[key] == r[key] and parse[s[0]] is None]
        else:
            frame = [s for s in rows if s[key] == r[key] and parse[s[0]] is not None and t - seconds <= parse[s[0]] <= t]
        out[r[0]] = fn(frame)
    return out


def test_distinct_counts_match_brute_force(spark):
    # Made-up merchants and locations, including NULLs and case variants.
    rows = [(i, r[1], r[2], r[3], m, loc) for i, (r, m, loc) in enumerate(zip(
        ROWS, ["x", "y", "x", None, "X", "x", "z", "x", "x", "y", "y", "q", "q"],
        ["L1", None, "L1", "L2", "L2", "l2", "L1", "L1", None, "L3", "L3", None, "L9"]), start=1)]
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[5], None) for r in rows],
                               "tx_id long, timestamp string, user_id string, amount double, merchant string, "
                               "location string, received_at timestamp")
    want_m = _brute(rows, 2, 2_592_000, lambda f: len({s[4] for s in f if s[4] is not None}))
    want_l = _brute(rows, 2, 2_592_000, lambda f: len({s[5] for s in f if s[5] is not None}))
    for rpb in (2_000_000, 1):
        got_m = {r.tx_id: r.merchant_count_30d for r in merchant_diversity(df, rows_per_bucket=rpb).collect()}
        got_l = {r.tx_id: r.location_count_30d for r in location_variance(df, rows_per_bucket=rpb).collect()}
        assert got_m == want_m
        assert got_l == want_l


def test_previous_transaction_gaps(spark):
    df = _archive(spark)
    for rpb in (2_000_000, 1):
        got = {r.tx_id: (r.amount_sum_1h, r.seconds_since_last) for r in spend_velocity(df, rows_per_bucket=rpb).collect()}
        assert got[1] == (100.0, None)
        assert got[2] == (200.0, 1800)
        assert got[3] == (1200.0, 1800)      # ties ordered by tx_id: 3 comes before 4
        assert got[4] == (1200.0, 0)
        assert got[5] == (1100.0, 1)
        assert got[10][1] is None and got[11][1] is None
        assert got[12] == (None, None)


def test_single_frame_operators_agree_with_the_pair(spark):
    from paysentry.operators.features import trailing_average, trailing_count

    df = _archive(spark)
    both = {r.tx_id: (r.user_tx_count_1h, r.user_avg_amount_30d) for r in trailing_features(df).collect()}
    counts = {r.tx_id: r.user_tx_count_1h for r in trailing_count(df).collect()}
    avgs = {r.tx_id: r.user_avg_amount_30d for r in trailing_average(df).collect()}
    assert {k: (counts[k], avgs[k]) for k in both} == both


def test_distinct_counts_without_broadcast(spark, monkeypatch):
    import paysentry.operators.features as FT

    rows = [(r[0], r[1], r[2], r[3], m) for r, m in zip(ROWS, ["x", "y", "x", None, "X", "x", "z", "x", "x", "y",
                                                                "q", "q", "q"])]
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], "l", None) for r in rows],
                               "tx_id long, timestamp string, user_id string, amount double, merchant string, "
                               "location string, received_at timestamp")
    want = _brute(rows, 2, 2_592_000, lambda f: len({s[4] for s in f if s[4] is not None}))
    monkeypatch.setattr(FT, "BROADCAST_KEY_LIMIT", 0)
    got = {r.tx_id: r.merchant_count_30d for r in FT.merchant_diversity(df, rows_per_bucket=1).collect()}
    assert got == want


def test_tasks_grow_in_number_with_the_table(spark):
    rows = spark.range(900).selectExpr("CAST(id % 30 AS STRING) AS _key", "id % 7 AS _bucket")
    spread = spread_by_bucket(rows, 40 * ROWS_PER_TASK)
    assert spread.rdd.getNumPartitions() == 40
    assert spread.withColumn("part", F.spark_partition_id()).groupBy("_key", "_bucket").agg(
        F.count_distinct("part").alias("parts")).where("parts > 1").count() == 0


def test_merged_partitions_keep_the_task_size(spark):
    rows = spark.range(900).selectExpr("CAST(id % 30 AS STRING) AS _key", "id % 7 AS _bucket")
    tasks = spark.sparkContext.defaultParallelism + 1
    spread = spread_by_bucket(rows, tasks * ROWS_PER_TASK)
    assert "REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
    assert spread.rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 7])
def test_frames_and_gaps_match_brute_force(spark, rows_per_bucket):
    # Made-up payments of two users, with ties, untimed rows and missing amounts.
    rows = [(i, f"2026-0{1 + i % 3}-{1 + i * 7 % 28:02d} 0{i % 4}:{i * 13 % 60:02d}:00" if i % 9 else None, "AB"[i % 5 == 0],
             None if i % 11 == 0 else i + 0.25) for i in range(120)]
    rows += [(i + 200, *row[1:]) for i, row in enumerate(rows[:40])]
    df = _archive(spark, [*rows, rows[3]])
    sums = _brute(rows, 2, 3600, lambda f: [s[3] for s in f if s[3] is not None])
    want = {i: sum(amounts) if amounts else None for i, amounts in sums.items()}
    gaps = {}
    for user in "AB":
        timed = sorted((datetime.datetime.fromisoformat(r[1]), r[0]) for r in rows if r[1] and r[2] == user)
        gaps |= {timed[0][1]: None} | {b[1]: (b[0] - a[0]).total_seconds() for a, b in zip(timed, timed[1:])}
    got = {r.tx_id: (r.amount_sum_1h, r.seconds_since_last) for r in spend_velocity(df, rows_per_bucket=rows_per_bucket).collect()}
    assert got == {i: (want[i], gaps.get(i)) for i in want}
    counts = {r.tx_id: r.user_tx_count_1h for r in trailing_features(df, rows_per_bucket=rows_per_bucket).collect()}
    assert counts == {i: len(amounts) for i, amounts in sums.items()}


def test_spend_and_gaps_come_from_one_pass(spark):
    plan = spend_velocity(_archive(spark))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "lag(" not in plan


def test_rows_are_sent_once_and_sorted_by_no_join(spark):
    # Many users with timed and untimed rows: none is split, so nothing has to be joined to them.
    plan = trailing_features(_archive(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "HashAggregate" not in plan.split("MapInArrow")[1].split("Union")[0]


def test_copies_with_missing_numbers_count_once(spark):
    # Made-up copies: NaN equals NaN, NULL equals NULL and 0.0 equals -0.0; other rows may share an id.
    rows = [(1, "2026-01-01 00:00:00", "A", amount) for amount in (0.0, -0.0, float("nan"), float("nan"), None, None, 5.0)]
    for rows_per_bucket in (2_000_000, 1):
        got = trailing_features(_archive(spark, rows), rows_per_bucket=rows_per_bucket).collect()
        assert sorted(str(abs(r.amount) if r.amount is not None else None) for r in got) == ["0.0", "5.0", "None", "nan"]
        assert {(r.user_tx_count_1h, r.user_avg_amount_30d) for r in got} == {(2, 2.5)}
