"""Every report with reference SQL equals that SQL on the test tables (and the odd copy)."""

from __future__ import annotations

import datetime as dt
import importlib
import math

import duckdb
import pytest

from ovenbird.plans import reference_sql

MODULES = ["ovenbird.plans.sensor_reports", "ovenbird.plans.credit_reports",
           "ovenbird.plans.credit_jobs", "ovenbird.plans.sensor_jobs",
           "ovenbird.plans.warehouse_reports", "ovenbird.plans.warehouse_jobs",
           "ovenbird.plans.sensor_sequences", "ovenbird.plans.credit_history", "ovenbird.streaming.readings_stream",
           "ovenbird.streaming.requests_stream"]
TABLES = ["raw_readings", "sensor_readings", "staged_lines", "customers", "score_requests",
          "score_replies"]


def _query(name):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_from_tables", None)
        if fn is not None:
            return fn
    return None


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, f"{x:.6g}" if isinstance(x, float) else str(x))
                 for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


CASES = [n for n in reference_sql.names() if _query(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = str(data_dir / scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    result = con.execute(reference_sql.text(name))
    columns = [d[0] for d in result.description]
    want = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
    df = _query(name)(spark, tables)
    assert df.columns == columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert all(_same(g, w) for g, w in zip(got, want))


def test_every_sql_file_has_a_query():
    assert CASES == reference_sql.names()
