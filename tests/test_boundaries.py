"""Inputs at the edges: folder tables, odd text, late files, interrupted epochs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from ovenbird.functions.csvtext import split_fields
from ovenbird.functions.requests import is_object, parse_body, whole_number_field
from ovenbird.operators.scoring import formula_scorer, score_customers, score_with_record
from ovenbird.plans import credit_jobs, sensor_jobs, sensor_reports
from ovenbird.schemas import RAW_READINGS, SENSOR_READINGS, STAGED_READING
from ovenbird.sources.files import STAGED_CSV_OPTIONS, read_landed, read_staged, write_staged
from ovenbird.sources.tables import ensure_table
from ovenbird.streaming import exactly_once, readings_stream
from ovenbird.streaming.sources import raw_reading_stream, table_files

LOADED = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)
HEADER = "sensor_id,timestamp,temperature,status,temperature_f"
# Sensor ids made up to be hard to write as CSV.
ODD_IDS = ["a\nb", 'say "on"', "back\\slash\\", "", "x, y", " padded "]


def _readings(spark, ids, temperature=20.5, day=5, arrived=6, name="f"):
    at = dt.datetime(2026, 4, arrived, tzinfo=dt.timezone.utc)
    rows = [(f"{name}.json", i, dt.date(2026, 4, day), at, s, "2026-04-05 08:00:00", temperature, "on")
            for i, s in enumerate(ids, 1)]
    return spark.createDataFrame(rows, RAW_READINGS)


def test_streams_read_file_and_folder_tables_alike(spark, folder):
    raw = _readings(spark, [f"S{i}" for i in range(30)])
    raw.repartition(3).write.parquet(f"{folder}/many/raw_readings.parquet")
    raw.coalesce(1).write.parquet(f"{folder}/one/part")
    part = next(f for f in spark.read.parquet(f"{folder}/one/part").inputFiles())
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = fs.Path(part)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(
        path, fs.Path(f"{folder}/one/raw_readings.parquet"))
    for kind in ("many", "one"):
        stream = raw_reading_stream(spark, table_files(f"{folder}/{kind}", "raw_readings"))
        got = readings_stream.run_until_caught_up(spark, readings_stream.normal_rows(stream),
                                                  f"{folder}/{kind}-out", f"{folder}/{kind}-ck")
        assert got.count() == 30


def test_odd_sensor_ids_reach_the_warehouse_unchanged(spark, folder):
    raw = _readings(spark, ODD_IDS)
    daily = sensor_jobs.run_sensor_etl_daily(spark, raw, f"{folder}/w", f"{folder}/s", f"{folder}/q",
                                             "2026-04-05", LOADED, after_id=7)
    every = sensor_jobs.run_sensor_etl_backfill(spark, raw, f"{folder}/w2", f"{folder}/s2",
                                                f"{folder}/q2", LOADED)
    assert sorted(r.sensor_id for r in daily.collect()) == sorted(ODD_IDS)
    assert [r.sensor_id for r in every.orderBy("id").collect()] == ODD_IDS
    assert sorted(r.id for r in daily.collect()) == list(range(8, 14))


def test_staged_csv_keeps_line_breaks_and_quotes(spark, folder):
    staged, _ = sensor_jobs.staged_rows(_readings(spark, ODD_IDS))
    write_staged(staged.drop("ds"), folder, "2026-04-05")
    got = {r.sensor_id or "" for r in read_staged(spark, folder).collect()}
    assert got == set(ODD_IDS)


def test_lines_of_another_csv_writer_parse_alike(spark):
    ids = ['a "b", c', 'x "y"', "ends in \\", "plain"]
    lines = []
    for value in ids:
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow([value, "2026-04-05 08:00:00", 1.5, "on", 34.7])
        lines.append((text.getvalue(),))
    parsed = spark.createDataFrame(lines, "line string").select(split_fields(F.col("line"))["sensor_id"].alias("id"))
    assert [r.id for r in parsed.collect()] == ids


def test_every_valid_staged_line_is_loaded(spark, folder):
    day = dt.date(2026, 4, 1)
    good = "{},2026-04-05 08:00:00,1.5,on,34.7"
    texts = [HEADER, good.format("S" * 60), good.format("S1"), "", "too,few"]
    lines = spark.createDataFrame([("f.csv", i, day, t) for i, t in enumerate(texts, 1)],
                                  "file_name string, line_no int, ds date, line string")
    loaded = sensor_jobs.load_staged_lines(spark, lines, f"{folder}/w", f"{folder}/q", LOADED)
    assert {r.sensor_id for r in loaded.collect()} == {"S" * 60, "S1"}
    assert loaded.count() + spark.read.parquet(f"{folder}/q").count() + 2 == len(texts)


@pytest.mark.parametrize(("body", "valid", "income"), [
    ('{"income": 1e7}', True, 10_000_000), ('{"income": 5000.5}', True, None), ('{"income": 5000}', True, 5000),
    ('{"income": "5000.0"}', True, 5000), ('{"income": 1} trailing', False, None), ('{"income": 1}, 2', False, None),
    ("[1]", False, None), ("{", False, None)])
def test_request_bodies(spark, body, valid, income):
    parsed = spark.createDataFrame([(body,)], "body string").select(parse_body("body").alias("v"))
    row = parsed.select(is_object(F.col("v")).alias("ok"), whole_number_field(F.col("v"), "income").alias("n")).first()
    assert row.ok == valid
    assert not valid or row.n == income


def test_alerts_do_not_depend_on_the_order_of_files(spark, folder):
    files = {day: _readings(spark, ["S1", "S1"], 120.0, day, day, f"f{day}").limit(1) for day in (5, 9, 7)}
    for order in ((5, 9, 7), (9, 7, 5)):
        place = f"{folder}/{'-'.join(map(str, order))}"
        for day in (*order, 9):  # the last file is delivered again
            files[day].write.mode("append").parquet(f"{place}/in")
            readings_stream.start_alerts(raw_reading_stream(spark, f"{place}/in"), f"{place}/out",
                                         f"{place}/ck").awaitTermination()
        assert spark.read.parquet(f"{place}/out").count() == 3


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_epoch_is_finished_on_restart(spark, folder, monkeypatch, moves):
    table, state = f"{folder}/w", f"{folder}/state"
    ensure_table(spark, table, SENSOR_READINGS)
    batch = spark.createDataFrame([("S1",), ("S2",)], "sensor_id string").repartition(2)

    def rows(df, start):
        return sensor_jobs.warehouse_batch(df.selectExpr("sensor_id", "timestamp_ntz '2026-04-05' AS timestamp",
                                                         "1.0D AS temperature", "1.0D AS temperature_f"), start, LOADED)

    names = exactly_once.list_names

    def interrupted(session, path):
        yield from [n for n in names(session, path) if n.startswith("part-")][:moves]
        raise KeyboardInterrupt

    monkeypatch.setattr(exactly_once, "list_names", interrupted)
    with pytest.raises(KeyboardInterrupt):
        exactly_once.append_epoch(batch, 0, table, state, rows)
    monkeypatch.setattr(exactly_once, "list_names", names)
    exactly_once.append_epoch(batch, 0, table, state, rows)
    rows(batch, 2).write.mode("append").parquet(table)  # another job appends in between
    exactly_once.append_epoch(batch, 1, table, state, rows)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4, 5, 6]


def test_malformed_landed_record_fails_whatever_is_read(spark, folder):
    spark.createDataFrame([('{"sensor_id": "S1", "temperature": 1.0}',), ("7 not an object",)], "value string").write.text(f"{folder}/ds=2026-04-05")
    with pytest.raises(Exception, match="malformed landed record"):
        read_landed(spark, folder).select("temperature").collect()


def test_backfill_stages_few_files(spark, folder):
    raw = spark.range(0, 6000, 1, 40).selectExpr(
        "concat('f', id % 90, '.json') AS file_name", "cast(id AS int) AS record_no",
        "date_add(date '2026-04-05', cast(id % 30 AS int)) AS ds", "timestamp '2026-05-01' AS arrived_at",
        "'S1' AS sensor_id", "'2026-04-05 08:00:00' AS timestamp", "20.0D AS temperature", "'on' AS status")
    sensor_jobs.run_sensor_etl_backfill(spark, raw, f"{folder}/w", f"{folder}/s", f"{folder}/q", LOADED)
    assert len(spark.read.text(f"{folder}/s").inputFiles()) < 100


def test_per_sensor_reports_read_only_what_they_use(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_readings.parquet")
    for report in (sensor_reports.sensor_daily_stats, sensor_reports.sensor_anomaly_rate,
                   sensor_reports.sensor_temperature_quantiles_approx):
        plan = report(raw)._jdf.queryExecution().executedPlan().toString()
        assert "arrived_at" not in plan and "status" not in plan


def test_staged_files_tell_empty_from_missing_text(spark, folder):
    rows = [("", dt.datetime(2026, 4, 9), 1.0, None, 33.8), (None, dt.datetime(2026, 4, 9), None, "", None)]
    write_staged(spark.createDataFrame(rows, STAGED_READING), folder, "2026-04-09", STAGED_CSV_OPTIONS)
    got = read_staged(spark, folder).drop("ds").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_answers_of_a_scorer_are_asked_for_once(spark, folder):
    """A run stops at a chunk; the next one with the same record goes on there."""
    applicants = spark.range(50).selectExpr("format_string('U%d', id) AS user_id", "5000 AS income", "1 AS loan_amt")
    calls, broken = f"{folder}/calls", f"{folder}/broken"

    def scorer(records):
        if any(r["user_id"] == "U25" for r in records) and not os.path.exists(broken):
            open(broken, "w").close()
            raise RuntimeError("the scorer is away")
        with open(calls, "a") as log:
            log.write(" ".join(sorted(r["user_id"] for r in records)) + "\n")
        return formula_scorer(3)(records)

    ask = lambda: score_with_record(applicants, scorer, f"{folder}/record", chunk_size=10, chunks_at_once=1)
    with pytest.raises(Exception, match="away"):
        ask()
    assert sorted(ask().collect()) == sorted(score_customers(applicants, 3).collect())
    assert ask().count() == 50
    lines = open(calls).read().split("\n")[:-1]
    assert len(lines) == len(set(lines)) == 5


@pytest.mark.parametrize("in_one_pass", [0, 20, 500_000])
def test_chains_of_conflicting_batches_are_settled_as_if_in_order(spark, in_one_pass):
    draw = random.Random(4)
    # Made-up requests: batches of a chain share a user with the next, others share users at random.
    users = {b: {f"u{b}", f"u{b + 1}"} if b < 12 else {f"v{draw.randrange(30)}" for _ in range(3)} for b in range(30)}
    stored, expected = {"u3", "v7"}, []
    seen = set(stored)
    for batch, names in users.items():
        if not seen & names:
            seen |= names
            expected.append(batch)
    checked = spark.createDataFrame([(b, u, True) for b, names in users.items() for u in names],
                                    "batch_id long, user_id string, batch_valid boolean")
    current = spark.createDataFrame([(u,) for u in stored], "user_id string")
    found = credit_jobs.accepted_insert_batches(current, checked, in_one_pass)
    assert sorted(r.batch_id for r in found.collect()) == expected
