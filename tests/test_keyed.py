"""Keyed tables in buckets, and tables defined in the catalog."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ovenbird.schemas import SENSOR_READINGS_DDL
from ovenbird.sources import keyed
from ovenbird.sources.tables import ensure_catalog_table


def files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/data/*/_bucket=*/*.parquet")}


def test_updates_rewrite_only_their_buckets(spark, folder):
    root = f"{folder}/customers"
    rows = spark.range(2000).select(F.concat(F.lit("C"), "id").alias("user_id"), F.lit(1).alias("credit_score"))
    keyed.replace_keyed(rows, root, "user_id", buckets=16)
    before, touched = files(root), set()
    for n in range(4):
        updates = spark.createDataFrame([(f"C{n}", None if n else 7), ("unknown", 9)], "user_id string, credit_score int")
        touched |= set(keyed.update_keyed(spark, root, updates, ["credit_score"]))
    assert len(touched) <= 4 and len(before) == 16
    after = files(root)
    assert {p: t for p, t in after.items() if p in before} == before
    assert {int(p.split("_bucket=")[1].split("/")[0]) for p in after if p not in before} == touched
    table = keyed.read_keyed(spark, root)
    assert table.count() == 2000
    assert {r.user_id: r.credit_score for r in table.where("credit_score IS NULL OR credit_score > 1").collect()} == {"C0": 7, "C1": None, "C2": None, "C3": None}


def test_readers_keep_a_whole_table_and_late_writers_fail(spark, folder, monkeypatch):
    root = f"{folder}/table"
    keyed.replace_keyed(spark.range(100), root, "id", buckets=4)
    reader = keyed.read_keyed(spark, root)
    known = keyed._current(spark, root)
    keyed.replace_keyed(keyed.read_keyed(spark, root).where("id < 50"), root, "id", buckets=4)
    assert reader.count() == 100
    assert keyed.read_keyed(spark, root).count() == 50
    monkeypatch.setattr(keyed, "_current", lambda *_: known)  # a writer that started before the change
    with pytest.raises(keyed.ConcurrentChangeError):
        keyed.replace_keyed(spark.range(3), root, "id", buckets=4)
    monkeypatch.undo()
    assert keyed.read_keyed(spark, root).count() == 50
    with pytest.raises(FileNotFoundError):
        keyed.read_keyed(spark, f"{folder}/none")


def test_the_catalog_holds_inserts_to_the_definition(spark, folder):
    name = "readings_of_the_catalog_test"
    for _ in range(2):
        ensure_catalog_table(spark, name, SENSOR_READINGS_DDL, f"{folder}/readings")
    columns = "(id, sensor_id, timestamp, temperature_c, temperature_f)"
    spark.sql(f"INSERT INTO {name} {columns} VALUES (1, 'a', TIMESTAMP_NTZ'2026-04-09 23:00:00', 20, 68)")
    (row,) = spark.table(name).collect()
    assert abs(row.created_at - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=10)
    with pytest.raises(Exception, match="50"):
        spark.sql(f"INSERT INTO {name} {columns} SELECT 2, repeat('x', 51), NULL, 1, 2")
    assert spark.table(name).count() == 1
