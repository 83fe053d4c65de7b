"""Landed JSON scans, table scans and the hourly window stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ovenbird.plans.sensor_reports import sensor_hourly_stats
from ovenbird.schemas import RAW_READINGS
from ovenbird.sources.files import scan_landed, write_landed
from ovenbird.sources.tables import read_table
from ovenbird.streaming.readings_stream import hourly_windows, run_until_caught_up
from ovenbird.streaming.sources import raw_reading_stream

ARRIVED = dt.datetime(2026, 4, 10, 9, tzinfo=dt.timezone.utc)


def _raw(spark):
    rows = [("sensor_data_20260409_a.json", i, dt.date(2026, 4, 9), ARRIVED, f"SENSOR_{i % 4}",
             f"2026-04-10 {i % 24:02d}:{i % 60:02d}:00" if i % 7 else "2026-04-10T01:00:00",
             float(20 + i % 90), "on") for i in range(1, 200)]
    return spark.createDataFrame(rows, RAW_READINGS)


def test_landed_scan_types_records_and_quarantines_bad_times(spark, folder):
    raw = _raw(spark)
    write_landed(raw, folder)
    records, bad_time = scan_landed(spark, folder)
    assert records.count() == raw.count()
    assert [f.name for f in records.schema.fields] == [
        "sensor_id", "timestamp", "temperature", "status", "file_name"]
    assert dict(records.dtypes)["timestamp"] == "timestamp_ntz"
    assert bad_time.count() == raw.where(F.col("record_no") % 7 == 0).count()


def test_landed_scan_fails_on_a_record_that_is_not_an_object(spark, folder):
    write_landed(_raw(spark), folder)
    bad_dir = os.path.join(folder, "ds=2026-04-11")
    os.makedirs(bad_dir)
    with open(os.path.join(bad_dir, "broken.json"), "w") as f:
        f.write('[1, 2, 3]\n')
    records, _ = scan_landed(spark, folder)
    with pytest.raises(Exception, match="broken.json"):
        records.collect()


def test_table_scan_does_not_depend_on_splits(spark, data_dir):
    path = str(data_dir / "sf0.001" / "customers.parquet")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        many = read_table(spark, path)
        assert many.rdd.getNumPartitions() > 1
        rows_many = sorted(many.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows_many == sorted(read_table(spark, path).collect(), key=str)
    pending = read_table(spark, path, pending_only=True)
    assert pending.count() == spark.read.parquet(path).where("credit_score IS NULL").count()


def test_hourly_windows_match_batch_hours_closed_by_watermark(spark, folder):
    raw = _raw(spark)
    raw.write.parquet(f"{folder}/in")
    got = run_until_caught_up(spark, hourly_windows(raw_reading_stream(spark, f"{folder}/in"),
                                                    lateness="0 seconds"),
                              f"{folder}/out", f"{folder}/ck")
    batch = {(r.sensor_id, r.hour_start): (r.readings, r.max_c)
             for r in sensor_hourly_stats(raw).collect()}
    emitted = {(r.sensor_id, r.hour_start): (r.readings, r.max_c) for r in got.collect()}
    assert emitted and all(batch[k] == v for k, v in emitted.items())
    latest = max(k[1] for k in batch)
    assert all(k in emitted for k in batch if k[1] < latest)


def test_batch_file_as_json_array_stages_recorded_values(spark, folder):
    """A batch file in its original form: one JSON array on one line."""
    from ovenbird.plans.sensor_jobs import transform_stage
    pair_a = [25.03, 54.32, 56.28, 37.55, 72.84, 54.85, 53.86, 125.63, 133.17, 63.37]
    records = ",".join(
        '{"sensor_id": "SENSOR_%d", "timestamp": "2026-04-10 09:00:03", "temperature": %s, '
        '"status": "on"}' % (i + 1, t) for i, t in enumerate(pair_a))
    day = os.path.join(folder, "landed", "ds=2026-04-09")
    os.makedirs(day)
    with open(os.path.join(day, "sensor_data_20260409.json"), "w") as f:
        f.write("[" + records + "]")
    staged = transform_stage(spark, os.path.join(folder, "landed"), os.path.join(folder, "staged"),
                             os.path.join(folder, "q"))
    got = {r.sensor_id: r.temperature_f for r in staged.collect()}
    # Fahrenheit values recorded for this batch by an earlier run of the transform step.
    assert got == {"SENSOR_1": 77.054, "SENSOR_2": 129.776, "SENSOR_3": 133.304,
                   "SENSOR_4": 99.59, "SENSOR_5": 163.11200000000002,
                   "SENSOR_6": 130.73000000000002, "SENSOR_7": 128.948, "SENSOR_10": 146.066}
    landed, _ = scan_landed(spark, os.path.join(folder, "landed"))
    assert {r.file_name for r in landed.collect()} == {"sensor_data_20260409.json"}


def test_staged_csv_in_original_form_reads_exact_doubles(spark, folder):
    """A staged file as the transform step wrote it for one recorded batch."""
    from ovenbird.sources.files import read_staged
    lines = ["sensor_id,timestamp,temperature,status,temperature_f",
             "SENSOR_1,2026-04-14 09:00:04,66.26,on,151.26800000000003",
             "SENSOR_2,2026-04-14 09:00:04,92.0,on,197.6",
             "SENSOR_3,2026-04-14 09:00:04,77.82,on,172.076",
             "SENSOR_8,2026-04-14 09:00:04,21.84,on,71.312",
             "SENSOR_10,2026-04-14 09:00:04,77.88,on,172.184"]
    day = os.path.join(folder, "ds=2026-04-13")
    os.makedirs(day)
    with open(os.path.join(day, "preprocessing_data_DAG20260414.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r.sensor_id: r for r in read_staged(spark, folder).collect()}
    assert rows["SENSOR_1"].temperature_f == 151.26800000000003
    assert rows["SENSOR_8"].timestamp == dt.datetime(2026, 4, 14, 9, 0, 4)
    assert {r.ds for r in rows.values()} == {dt.date(2026, 4, 13)}


def test_rolling_windows_count_each_reading_per_overlapping_window(spark, folder):
    raw = _raw(spark)
    raw.write.parquet(f"{folder}/in")
    got = run_until_caught_up(spark, hourly_windows(raw_reading_stream(spark, f"{folder}/in"),
                                                    lateness="0 seconds", slide="30 minutes"),
                              f"{folder}/out", f"{folder}/ck").collect()
    from ovenbird.functions.timetext import parse_reading_time
    rows = (raw.where("temperature < 100").withColumn("t", parse_reading_time("timestamp"))
            .where("t IS NOT NULL").select("sensor_id", "t").collect())
    assert got
    for w in got:
        assert (w.hour_end - w.hour_start) == dt.timedelta(hours=1)
        expected = sum(1 for r in rows if r.sensor_id == w.sensor_id
                       and w.hour_start <= r.t < w.hour_end)
        assert w.readings == expected
