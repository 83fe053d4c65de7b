"""Staged CSV lines: parser against Python's csv module, audit laws."""

from __future__ import annotations

import csv
import datetime as dt
import re

from ovenbird.operators.staged import audit_staged_files, parse_staged_lines
from ovenbird.schemas import STAGED_HEADER

D = dt.date(2026, 4, 1)
# Staged files made up for the test, with odd lines of every kind seen in staging.
FILES = {
    "good.csv": [STAGED_HEADER, "SENSOR_1,2026-04-02 10:00:00,25.03,on,77.054",
                 '"SENSOR_4, spare",2026-04-02 10:00:01,61.08,on,141.94400000000002',
                 "SENSOR_2,2026-04-02 10:00:02,73.3,ON,163.94\r", "",
                 "SENSOR_3,2026-04-02 10:00:03,60.8", "SENSOR_9,2026-04-02 10:00:04,n/a,on,n/a",
                 "SENSOR_7,2026-04-02 10:00:05,,on,", " SENSOR_8 ,2026-04-02 10:00:06,1.5,off,34.7",
                 "SENSOR_5,2026-04-02T10:00:07,1.5,on,34.7", "a,b,c,d,e,f", "\r"],
    "header_only.csv": [STAGED_HEADER, ""],
    "bad_header.csv": ["id,timestamp,temperature,status,temperature_f",
                       "SENSOR_1,2026-04-02 10:00:00,25.03,on,77.054"],
}
_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _lines(spark):
    rows = [(f, i + 1, D, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, ds date, line string")


def _float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _brute_force():
    """Valid rows by Python's csv module and the staged-line rules."""
    out = {}
    for name, lines in FILES.items():
        if lines[0] != STAGED_HEADER:
            continue
        for no, line in enumerate(lines[1:], start=2):
            clean = line[:-1] if line.endswith("\r") else line
            if clean == "":
                continue
            fields = next(csv.reader([clean]))
            if len(fields) != 5 or not _TIME.fullmatch(fields[1]):
                continue
            t, f = _float(fields[2]), _float(fields[4])
            if t is None or f is None:
                continue
            out[(name, no)] = (fields[0] or None, fields[3] or None, t, f)
    return out


def test_parser_matches_csv_module(spark):
    rows, quarantine = parse_staged_lines(_lines(spark))
    got = {(r.file_name, r.line_no): (r.sensor_id, r.status, r.temperature, r.temperature_f)
           for r in rows.collect()}
    assert got == _brute_force()
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons[("bad_header.csv", 2)] == "bad_header"
    assert reasons[("good.csv", 6)] == "malformed"
    assert ("good.csv", 5) not in reasons          # blank lines are skipped


def test_audit_law_and_header_only(spark):
    audit = {r.file_name: r for r in audit_staged_files(_lines(spark)).collect()}
    for name, r in audit.items():
        assert r.lines == 1 + r.blank + r.valid + r.rejected
        assert r.lines == len(FILES[name])
    assert audit["header_only.csv"].header_only
    assert audit["good.csv"].blank == 2 and audit["good.csv"].valid == 4


def test_line_numbers_are_exact_across_file_splits(spark, folder):
    from ovenbird.operators.staged import read_staged_text
    import os
    day = os.path.join(folder, "ds=2026-04-01")
    os.makedirs(day)
    with open(os.path.join(day, "big.csv"), "w", newline="") as f:
        f.write(STAGED_HEADER + "\n")
        for i in range(2, 6001):
            f.write(f"SENSOR_{i},2026-04-02 10:00:00,{i}.5,on,1.0" + ("\r\n" if i % 50 == 0 else "\n"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        lines = read_staged_text(spark, folder)
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 6000
    for r in rows:
        if r.line_no > 1:
            assert r.line.startswith(f"SENSOR_{r.line_no},"), r
        assert r.ds == D and r.file_name == "big.csv"
    assert sum(r.line.endswith("\r") for r in rows) == 120
