"""Streaming jobs: restarts, waves of new files, replayed epochs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ovenbird.plans import sensor_jobs
from ovenbird.plans.credit_reports import score_request_batches
from ovenbird.schemas import RAW_READINGS, SENSOR_READINGS
from ovenbird.sources.files import write_landed
from ovenbird.sources.tables import ensure_table
from ovenbird.streaming import incremental
from ovenbird.streaming.exactly_once import append_epoch
from ovenbird.streaming.readings_stream import (normal_rows, run_until_caught_up, start_alerts,
                                                start_hourly_windows)
from ovenbird.streaming.requests_stream import run_request_scoring
from ovenbird.streaming.sources import raw_reading_stream, request_stream

LOADED = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)


def _wave(spark, n, day):
    arrived = dt.datetime(2026, 4, day, 9, tzinfo=dt.timezone.utc)
    ds = dt.date(2026, 4, day - 1)
    name = f"sensor_data_{ds:%Y%m%d}_w.json"
    rows = [(name, i, ds, arrived, f"SENSOR_{i % 3}", f"2026-04-{day:02d} 08:00:{i % 60:02d}",
             [25.5, 100.0, 140.25, float("nan"), None, 99.999999][i % 6], "on")
            for i in range(1, n + 1)]
    rows.append(rows[1])   # a record delivered twice
    return spark.createDataFrame(rows, RAW_READINGS)


def test_normal_and_alert_streams_survive_restart(spark, folder):
    source, out, alerts = f"{folder}/in", f"{folder}/out", f"{folder}/alerts"
    waves = [_wave(spark, 30, 10), _wave(spark, 20, 11)]
    for wave in waves:
        wave.write.mode("append").parquet(source)
        run_until_caught_up(spark, normal_rows(raw_reading_stream(spark, source)), out,
                            f"{folder}/ck-out")
        start_alerts(raw_reading_stream(spark, source), alerts,
                     f"{folder}/ck-alerts").awaitTermination()
    # A run with no new files writes nothing.
    got = run_until_caught_up(spark, normal_rows(raw_reading_stream(spark, source)), out,
                              f"{folder}/ck-out")
    everything = waves[0].unionByName(waves[1])
    assert sorted(got.collect()) == sorted(normal_rows(everything).collect())
    alerted = spark.read.parquet(alerts)
    assert alerted.count() == alerted.select("file_name", "record_no").distinct().count()
    assert alerted.count() == (everything.where((F.col("temperature") >= 100)
                                                & ~F.isnan("temperature"))
                               .select("file_name", "record_no").distinct().count())


def test_hourly_windows_go_on_over_waves_without_state_for_each_record(spark, folder):
    def wave(*times):
        rows = [("sensor_data_20260410_w.json", n, dt.date(2026, 4, 10), LOADED, "SENSOR_1",
                 f"2026-04-10 {time}", float(n), "on") for n, time in times]
        spark.createDataFrame(rows, RAW_READINGS).write.mode("append").parquet(f"{folder}/in")
        query = start_hourly_windows(raw_reading_stream(spark, f"{folder}/in"), f"{folder}/out",
                                     f"{folder}/ck", lateness="30 minutes")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        return sorted((r.hour_start.hour, r.readings, r.max_c)
                      for r in spark.read.parquet(f"{folder}/out").collect())

    assert wave((1, "08:10:00"), (2, "08:50:00"), (2, "08:50:00"), (3, "09:20:00")) == []
    # Reading 2 comes once more, 4 just in time and 5 too late.
    closed = wave((2, "08:50:00"), (4, "08:55:00"), (5, "08:50:00"), (6, "09:40:00"))
    assert closed == [(8, 3, 4.0)]
    assert wave((7, "08:59:00"), (8, "09:45:00"), (3, "09:20:00"), (9, "10:30:00")) == [
        (8, 3, 4.0), (9, 3, 8.0)]


def test_request_stream_equals_batch_scoring(spark, folder):
    t = dt.datetime(2026, 4, 5, tzinfo=dt.timezone.utc)
    # Request bodies made up for the test; batch 2 holds an invalid request.
    rows = [(1, 1, t, '{"user_id": "A", "income": 5000, "loan_amt": 1}'),
            (2, 1, t, '{"user_id": "B", "income": "7000.0", "loan_amt": 1}'),
            (3, 2, t, '{"user_id": "C", "income": 5000.5, "loan_amt": 1}'),
            (4, 2, t, '{"user_id": "D", "income": 1, "loan_amt": 1}'),
            (5, 3, t, '{"user_id": "A", "income": 5000, "loan_amt": 1}')]
    schema = "request_id long, batch_id long, received_at timestamp, body string"
    src = f"{folder}/requests"
    spark.createDataFrame(rows[:2], schema).write.parquet(src)
    run_request_scoring(spark, request_stream(spark, src), f"{folder}/out", f"{folder}/rej",
                        f"{folder}/ck")
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(src)
    got = run_request_scoring(spark, request_stream(spark, src), f"{folder}/out",
                              f"{folder}/rej", f"{folder}/ck")
    want, _ = score_request_batches(spark.createDataFrame(rows, schema), 42)
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r.request_id for r in got.collect()} == {1, 2, 5}


def test_incremental_etl_equals_backfill(spark, folder):
    warehouse = f"{folder}/wh"
    ensure_table(spark, warehouse, SENSOR_READINGS)
    landing, staged, ck = f"{folder}/landed", f"{folder}/staged", f"{folder}/ck"
    waves = [_wave(spark, 30, 10), _wave(spark, 20, 11)]
    for wave in waves:
        write_landed(wave, landing)
        incremental.stage_new(spark, landing, staged, f"{ck}/stage").awaitTermination()
        incremental.load_new(spark, staged, warehouse, f"{ck}/load", LOADED).awaitTermination()
    incremental.stage_new(spark, landing, staged, f"{ck}/stage").awaitTermination()
    incremental.load_new(spark, staged, warehouse, f"{ck}/load", LOADED).awaitTermination()
    got = spark.read.parquet(warehouse)
    backfill = sensor_jobs.run_sensor_etl_backfill(
        spark, waves[0].unionByName(waves[1]), f"{folder}/wh2", f"{folder}/st2", f"{folder}/q2",
        LOADED)
    cols = ["sensor_id", "timestamp", "temperature_c", "temperature_f"]
    assert sorted(got.select(cols).collect()) == sorted(backfill.select(cols).collect())
    assert got.select("id").distinct().count() == got.count()


def test_replayed_epoch_appends_once(spark, folder):
    table = f"{folder}/wh"
    ensure_table(spark, table, SENSOR_READINGS)
    batch = spark.createDataFrame([("S1",), ("S2",)], "sensor_id string")

    def make_rows(df, start):
        return df.select((F.monotonically_increasing_id() * 0 + start + 1).alias("id"),
                         "sensor_id")

    for _ in range(3):
        append_epoch(batch.limit(1), 0, table, f"{folder}/state", make_rows)
    append_epoch(batch.where("sensor_id = 'S2'"), 1, table, f"{folder}/state", make_rows)
    ids = sorted(r.id for r in spark.read.parquet(table).collect())
    assert ids == [1, 2]


def test_gathered_staged_files_load_in_few_batches(spark, folder):
    header, root = "sensor_id,timestamp,temperature,status,temperature_f", f"{folder}/staged"
    # Staged lines made up for the test; each file has a malformed one.
    lines = [(line, f"f{n}.csv", dt.date(2026, 4, 1 + n % 2)) for n in range(12)
             for line in (header, f"S{n},2026-04-02 08:00:00,{n}.5,on,1.0", "S,never,1.0,on,33.8")]
    (spark.createDataFrame(lines, "value string, file_name string, ds date").coalesce(1)
     .write.partitionBy("ds", "file_name").text(root))
    for _ in range(2):
        query = incremental.load_staged_text(spark, root, f"{folder}/wh", f"{folder}/ck",
                                             f"{folder}/bad", LOADED)
        query.awaitTermination()
    got = spark.read.parquet(f"{folder}/wh")
    assert sorted(r.sensor_id for r in got.collect()) == sorted(f"S{n}" for n in range(12))
    assert got.select("id").distinct().count() == 12
    bad = spark.read.parquet(f"{folder}/bad")
    assert bad.count() == 12 and bad.select("epoch").distinct().count() == 1
