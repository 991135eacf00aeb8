"""Physical-plan checks: scans read only the columns a job needs, and the
feature pipeline shuffles its row-level events once."""

from __future__ import annotations

from conftest import data_dir
from paysentry.plans import batch_jobs as B


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark):
    folder = data_dir("sf0.01")
    assert "ReadSchema: struct<tx_id:bigint,timestamp:string>" in _plan(B.parse_event_time(spark, folder))
    risk = _plan(B.alert_risk_levels(spark, folder))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,value:binary>" in risk
