"""Queries without reference SQL, against brute-force Python over the test tables."""

from __future__ import annotations

import csv
import hashlib
import math
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest

from ovenbird.plans import  sensor_jobs, sensor_reports
from ovenbird.schemas import STAGED_HEADER

SCALES = ["sf0.001", "odd"]
_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _valid_fields(line):
    clean = line[:-1] if line.endswith("\r") else line
    if clean == "":
        return "blank", None
    fields = next(csv.reader([clean]))
    if len(fields) != 5 or not _TIME.fullmatch(fields[1]):
        return "rejected", None
    if _float(fields[2]) is None or _float(fields[4]) is None:
        return "rejected", None
    return "valid", fields


@pytest.mark.parametrize("scale", SCALES)
def test_csv_scan_and_audit_against_csv_module(spark, data_dir, scale):
    tables = str(data_dir / scale)
    lines = pd.read_parquet(f"{tables}/staged_lines.parquet")
    want_rows, want_audit = {}, {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header_ok = group.iloc[0].line_no == 1 and group.iloc[0].line.rstrip("\r") == STAGED_HEADER
        counts = Counter()
        for r in group.itertuples():
            if r.line_no == 1:
                continue
            kind, fields = _valid_fields(r.line)
            counts[kind] += 1
            if kind == "valid" and header_ok:
                want_rows[(name, r.line_no)] = (fields[0] or None, _float(fields[2]),
                                                fields[3] or None, _float(fields[4]))
        want_audit[name] = (len(group), counts["blank"], counts["valid"], counts["rejected"])
    got = {(r.file_name, r.line_no): (r.sensor_id, r.temperature, r.status, r.temperature_f)
           for r in sensor_jobs.csv_scan_from_tables(spark, tables).collect()}
    assert got == want_rows
    audit = {r.file_name: (r.lines, r.blank, r.valid, r.rejected)
             for r in sensor_jobs.staged_file_audit_from_tables(spark, tables).collect()}
    assert audit == want_audit
    rejected = {(r.file_name, r.line_no): r.reason
                for r in sensor_jobs.staged_quarantine_from_tables(spark, tables).collect()}
    want_rejected = {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header_ok = group.iloc[0].line_no == 1 and group.iloc[0].line.rstrip("\r") == STAGED_HEADER
        for r in group.itertuples():
            kind, _ = _valid_fields(r.line) if r.line_no > 1 else ("header", None)
            if not header_ok and kind != "blank":
                want_rejected[(name, r.line_no)] = "bad_header"
            elif kind == "rejected":
                want_rejected[(name, r.line_no)] = "malformed"
    assert rejected == want_rejected


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_sensors_within_five_percent(spark, data_dir, scale):
    tables = str(data_dir / scale)
    raw = pd.read_parquet(f"{tables}/raw_readings.parquet")
    exact = raw.dropna(subset=["sensor_id"]).groupby("ds").sensor_id.nunique()
    rows = raw.groupby("ds").size()
    for r in sensor_reports.distinct_sensors_per_day_approx_from_tables(spark, tables).collect():
        assert r.rows == rows[r.ds]
        assert abs(r.sensors - exact[r.ds]) <= 0.05 * exact[r.ds]


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_within_rank_error(spark, data_dir, scale):
    tables = str(data_dir / scale)
    raw = pd.read_parquet(f"{tables}/raw_readings.parquet").drop_duplicates(["file_name", "record_no"])
    normal = raw[raw.sensor_id.notna() & raw.temperature.notna() & (raw.temperature < 100)]
    values = {k: sorted(g.temperature) for k, g in normal.groupby("sensor_id")}
    result = sensor_reports.sensor_temperature_quantiles_approx_from_tables(spark, tables).collect()
    assert {r.sensor_id for r in result} == set(values)
    for r in result:
        xs = values[r.sensor_id]
        n = len(xs)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in xs
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
            assert not math.isnan(v)
