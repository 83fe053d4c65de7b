"""Steps that hold or sort readings take more tasks for more rows, and land them in little space."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ovenbird.operators import sizing
from ovenbird.plans import sensor_jobs, sensor_reports
from ovenbird.schemas import RAW_READINGS, SENSOR_READINGS
from ovenbird.sources.files import read_landed, write_landed

ARRIVED = dt.datetime(2026, 4, 10, 9, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("sensor_data_20260409_a.json", n, dt.date(2026, 4, 9), ARRIVED, f"SENSOR_{n % 3}",
             f"2026-04-09 08:{n // 60 % 60:02d}:{n % 60:02d}", float(n % 150), "on") for n in range(3000)]
    return spark.createDataFrame(rows + rows[:50], RAW_READINGS)


def tasks_with_rows(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_removing_copies_takes_more_tasks_for_more_rows(raw, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    once = sensor_reports.raw_dedup(raw)
    assert once.count() == 3000 and tasks_with_rows(once) > 50


def test_rows_are_dealt_out_without_sorting_until_tasks_would_be_too_large(raw, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    assert sizing.tasks_for(raw) == 200
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", 10)
    assert sizing.tasks_for(raw) == 305


def test_numbering_takes_more_tasks_for_more_rows(spark, raw, folder, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    raw.write.parquet(f"{folder}/raw_readings.parquet")
    spark.createDataFrame([], SENSOR_READINGS).write.parquet(f"{folder}/sensor_readings.parquet")
    numbered = sensor_jobs.row_identity_from_tables(spark, folder)
    assert tasks_with_rows(numbered) > 30
    ids = [r.id for r in numbered.orderBy("record_no").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_landed_readings_take_little_space(spark, raw, folder):
    write_landed(raw, f"{folder}/landed")
    written = sum(f.stat().st_size for f in Path(f"{folder}/landed").rglob("part-*"))
    assert written < 40 * 3050
    assert read_landed(spark, f"{folder}/landed").select("record_no").exceptAll(raw.select("record_no")).count() == 0


def test_staged_readings_take_little_space(spark, raw, folder):
    write_landed(raw, f"{folder}/landed")
    staged = sensor_jobs.transform_stage(spark, f"{folder}/landed", f"{folder}/staged", f"{folder}/bad")
    written = sum(f.stat().st_size for f in Path(f"{folder}/staged").rglob("part-*"))
    assert staged.count() == raw.where("temperature < 100").count() > 2000 and written < 20 * 2000


def test_latest_reading_sorts_only_the_latest_times(raw, capsys):
    latest = sensor_reports.sensor_latest_reading(raw)
    assert {r.sensor_id: r.record_no for r in latest.collect()} == {"SENSOR_0": 2997, "SENSOR_1": 2998, "SENSOR_2": 2999}
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.index("SortAggregate") < plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")
