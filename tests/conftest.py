"""Shared fixtures: one local Spark session, the data folders and DuckDB."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from paysentry.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("paysentry-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
                                  "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("payments", "payment_messages", "alert_messages", "alert_history", "chargebacks"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).df()


def _norm(series: pd.Series) -> pd.Series:
    if series.dtype == object and any(isinstance(v, datetime.date) for v in series.dropna()):
        series = pd.to_datetime(series)
    if pd.api.types.is_datetime64_any_dtype(series):
        s = pd.to_datetime(series, utc=True) if series.dt.tz is None else series.dt.tz_convert("UTC")
        return s.dt.as_unit("us").astype("int64").where(series.notna(), None).astype(object)
    return series.astype(object).where(series.notna(), None)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-12) -> None:
    """Equal row counts and, after sorting by ``key``, equal values (doubles to
    a relative tolerance, NaN equal to NaN, NULL equal to NULL)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected)
    g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    for col in g.columns:
        for i, (a, b) in enumerate(zip(_norm(g[col]), _norm(e[col]))):
            if a is None or b is None:
                assert a is None and b is None, (col, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                fa, fb = float(a), float(b)
                assert (math.isnan(fa) and math.isnan(fb)) or math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9), \
                    (col, i, a, b)
            else:
                assert a == b, (col, i, a, b)
