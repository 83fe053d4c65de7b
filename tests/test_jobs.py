"""End-to-end jobs on small tables built here."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import struct

import pytest
from pyspark.sql import functions as F

from ovenbird.operators.mutations import KeyConflictError
from ovenbird.operators.scoring import formula_scorer, score_customers, score_with_model
from ovenbird.operators.validation import EmptyBatchError
from ovenbird.plans import credit_jobs, sensor_jobs
from ovenbird.schemas import CUSTOMERS, RAW_READINGS

ARRIVED = dt.datetime(2026, 4, 10, 9, 5, tzinfo=dt.timezone.utc)
LOADED = dt.datetime(2026, 4, 10, 12, 0, tzinfo=dt.timezone.utc)
# Readings of a recorded run (run date 2026-04-09) and the staged Fahrenheit values.
PAIR_A = [(25.03, 77.054), (54.32, 129.776), (56.28, 133.304), (37.55, 99.59),
          (72.84, 163.11200000000002), (54.85, 130.73000000000002), (53.86, 128.948),
          (125.63, None), (133.17, None), (63.37, 146.066)]


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def raw_rows(ds=dt.date(2026, 4, 9), with_odd=True):
    name = f"sensor_data_{ds:%Y%m%d}_a.json"
    rows = [(name, i + 1, ds, ARRIVED, f"SENSOR_{i + 1}", "2026-04-10 09:00:03", t, "on")
            for i, (t, _) in enumerate(PAIR_A)]
    if with_odd:
        rows += [(name, 11, ds, ARRIVED, "SENSOR_11", "2026-04-10T09:00:03", 30.0, "on"),
                 (name, 12, ds, ARRIVED, "S" * 51, "2026-04-10 09:00:03", 31.0, "on"),
                 (name, 13, ds, ARRIVED, None, "2026-04-10 09:00:03", float("nan"), "on"),
                 (name, 14, ds, ARRIVED, "SENSOR_14", None, None, None),
                 (name, 15, ds, ARRIVED, " sensor_15 ", "2026-04-10 09:00:04", 100.0, "off"),
                 (name, 16, ds, ARRIVED, "SENSOR_16", "2026-04-10 09:00:05", 99.999999, "off"),
                 (name, 16, ds, ARRIVED, "SENSOR_16", "2026-04-10 09:00:05", 99.999999, "off")]
    return rows


def test_daily_etl_matches_recorded_run(spark, folder):
    raw = spark.createDataFrame(raw_rows(), RAW_READINGS)
    out = sensor_jobs.run_sensor_etl_daily(spark, raw, f"{folder}/wh", f"{folder}/staged",
                                           f"{folder}/q", "2026-04-09", LOADED).collect()
    # Eight normal pair-A rows plus the repeated 99.999999 record twice.
    assert len(out) == 10
    assert sorted(r.id for r in out) == list(range(1, 11))
    got = sorted((r.sensor_id, r.temperature_c, r.temperature_f) for r in out)
    want = sorted([(f"SENSOR_{i + 1}", f32(c), f32(f)) for i, (c, f) in enumerate(PAIR_A) if f]
                  + [("SENSOR_16", 100.0, f32(99.999999 * 1.8 + 32))] * 2)
    assert got == want
    assert {r.created_at for r in out} == {LOADED.replace(tzinfo=None)}
    staged = sorted(glob.glob(f"{folder}/staged/ds=2026-04-09/*.csv"))
    lines = [row for p in staged for row in csv.reader(open(p))]
    assert lines[0] == ["sensor_id", "timestamp", "temperature", "status", "temperature_f"]
    data = [row for row in lines if row[0] != "sensor_id"]
    assert ["SENSOR_5", "2026-04-10 09:00:03", "72.84", "on", "163.11200000000002"] in data
    quarantined = {r.reason for r in spark.read.parquet(f"{folder}/q").collect()}
    assert quarantined == {"bad_time", "long_sensor_id"}
    again = sensor_jobs.run_sensor_etl_daily(spark, raw, f"{folder}/wh", f"{folder}/staged",
                                             f"{folder}/q", "2026-04-09", LOADED)
    assert sorted(r.id for r in again.collect()) == list(range(11, 21))
    assert spark.read.parquet(f"{folder}/wh").count() == 20


def test_backfill_orders_ids_by_date_and_stages_empty_dates(spark, folder):
    rows = raw_rows(dt.date(2026, 4, 11)) + raw_rows(dt.date(2026, 4, 9), with_odd=False)
    rows.append(("sensor_data_20260410_b.json", 1, dt.date(2026, 4, 10), ARRIVED, "SENSOR_1",
                 "2026-04-11 09:00:00", 150.0, "on"))
    raw = spark.createDataFrame(rows, RAW_READINGS)
    out = sensor_jobs.run_sensor_etl_backfill(spark, raw, f"{folder}/wh", f"{folder}/staged",
                                              f"{folder}/q", LOADED)
    assert out.count() == 18
    header_only = glob.glob(f"{folder}/staged/ds=2026-04-10/*.csv")
    assert header_only and open(header_only[0]).read().strip() == (
        "sensor_id,timestamp,temperature,status,temperature_f")
    # The eight rows of 2026-04-09 take the lowest ids, those of 2026-04-11 the rest.
    first = out.where(F.col("id") <= 8).collect()
    assert sorted(r.temperature_c for r in first) == sorted(f32(c) for c, f in PAIR_A if f)
    assert sorted(r.id for r in out.collect()) == list(range(1, 19))


def test_extract_land_replaces_only_dates_written(spark, folder):
    day9 = spark.createDataFrame(raw_rows(dt.date(2026, 4, 9)), RAW_READINGS)
    day11 = spark.createDataFrame(raw_rows(dt.date(2026, 4, 11), with_odd=False), RAW_READINGS)
    sensor_jobs.extract_land(day9, f"{folder}/landed")
    sensor_jobs.extract_land(day11, f"{folder}/landed")
    back = sensor_jobs.extract_land(day9, f"{folder}/landed")
    assert back.count() == day9.count() + day11.count()
    nan = back.where(F.isnan("temperature")).count()
    assert nan == 1 and back.where(F.col("sensor_id") == " sensor_15 ").count() == 1


def _customers(spark):
    rows = [("C001", 5000, 2000, None, None, LOADED), ("C002", 4000, 5000, 617, "B", LOADED),
            ("C003", None, 1000, None, None, LOADED), ("C004", -1500, 10, None, "A", LOADED),
            ("c001", 70000, 1, None, None, LOADED)]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_refresh_scores_pending_and_quarantines(spark, folder):
    path = f"{folder}/customers"
    _customers(spark).write.parquet(path)
    out = {r.user_id: r for r in credit_jobs.refresh_scores(
        spark, path, seed=42, quarantine=f"{folder}/q").collect()}
    assert (out["C001"].credit_score, out["C001"].grade) == (391, "C")
    assert (out["C002"].credit_score, out["C002"].grade) == (617, "B")
    assert out["C003"].credit_score is None
    assert out["C004"].credit_score < 600 and out["C004"].grade == "C"
    assert out["c001"].credit_score == 990 and out["c001"].grade == "A"
    assert [r.user_id for r in spark.read.parquet(f"{folder}/q").collect()] == ["C003"]
    before = sorted(spark.read.parquet(path).collect())
    credit_jobs.refresh_scores(spark, path, seed=42)   # only C003 pending, not scorable
    assert sorted(spark.read.parquet(path).collect()) == before


def test_insert_batches_equals_sequential_inserts(spark, folder):
    path = f"{folder}/customers"
    _customers(spark).write.parquet(path)
    # Request batches made up for the test: conflicts, repeats and chains across batches.
    bodies = {1: ["N1", "N2"], 2: ["N2", "N3"], 3: ["N4", "C001"], 4: ["N5", "N5"],
              5: ["N3", "N6"], 6: ["N7", "bad"], 7: ["N7"], 8: ["N6"]}
    rows, rid = [], 0
    for b, users in bodies.items():
        for u in users:
            rid += 1
            body = ('{"user_id": "%s", "income": 5000, "loan_amt": 1}' % u if u != "bad"
                    else '{"user_id": "x", "income": "abc", "loan_amt": 1}')
            rows.append((rid, b, LOADED, body))
    requests = spark.createDataFrame(rows, "request_id long, batch_id long, received_at timestamp, body string")
    out = credit_jobs.insert_batches(spark, path, requests, seed=42, loaded_at=LOADED)
    existing = {"C001", "C002", "C003", "C004", "c001"}
    expected = set(existing)
    for b, users in bodies.items():
        if "bad" in users or len(set(users)) != len(users) or set(users) & expected:
            continue
        expected |= set(users)
    assert expected == existing | {"N1", "N2", "N3", "N6", "N7"}
    got = {r.user_id for r in out.collect()}
    assert got == expected
    new = out.where(F.col("user_id").startswith("N")).collect()
    assert all(r.income is None and r.loan_amt is None and r.credit_score for r in new)


def test_insert_request_batch_fails_whole_on_conflict(spark, folder):
    path = f"{folder}/customers"
    _customers(spark).write.parquet(path)
    rows = [(1, 1, LOADED, '{"user_id": "N1", "income": 1, "loan_amt": 1}'),
            (2, 1, LOADED, '{"user_id": "C002", "income": 1, "loan_amt": 1}')]
    requests = spark.createDataFrame(rows, "request_id long, batch_id long, received_at timestamp, body string")
    with pytest.raises(KeyConflictError):
        credit_jobs.insert_request_batch(spark, path, requests, 1)
    assert spark.read.parquet(path).count() == 5


def test_apply_replies_latest_valid_wins_known_only(spark, folder):
    path = f"{folder}/customers"
    _customers(spark).write.parquet(path)
    t1, t2 = LOADED, LOADED + dt.timedelta(hours=1)
    rows = [(1, 1, t1, "C001", 500, "C"), (2, 1, t2, "C001", 810, "A"), (2, 2, t2, "C001", None, "B"),
            (2, 3, t2, "C999", 700, "B"), (1, 2, t1, "C002", 5000000000, "A"), (2, 4, t2, "C003", 1200, " a")]
    replies = spark.createDataFrame(rows, "batch_id long, reply_no int, received_at timestamp, user_id string, credit_score long, grade string")
    out = {r.user_id: r for r in credit_jobs.apply_replies(spark, path, replies).collect()}
    assert len(out) == 5 and "C999" not in out
    assert (out["C001"].credit_score, out["C001"].grade) == (810, "A")
    assert (out["C002"].credit_score, out["C002"].grade) == (617, "B")
    assert (out["C003"].credit_score, out["C003"].grade) == (1200, " a")
    empty = replies.where("credit_score IS NULL")
    with pytest.raises(EmptyBatchError):
        credit_jobs.apply_replies(spark, path, empty)


def test_truncate_reload_keeps_definition(spark, folder):
    path = f"{folder}/customers"
    _customers(spark).write.parquet(path)
    applicants = spark.createDataFrame([("N1", 100, 5)], "user_id string, income int, loan_amt int")
    out = credit_jobs.truncate_reload(spark, path, applicants, loaded_at=LOADED)
    rows = out.collect()
    assert [(r.user_id, r.income, r.credit_score) for r in rows] == [("N1", 100, None)]
    assert out.schema == spark.read.parquet(path).schema


def test_model_scorer_equals_formula_for_any_chunk(spark):
    applicants = spark.range(2500).select(F.format_string("U%d", "id").alias("user_id"),
                                          ((F.col("id") * 37) % 70000 - 5000).cast("int").alias("income"),
                                          F.lit(1).cast("int").alias("loan_amt"))
    want = sorted(score_customers(applicants, 9).collect())
    for chunk in (1, 7, 1000):
        got = sorted(score_with_model(applicants.repartition(5), formula_scorer(9), chunk).collect())
        assert got == want


def test_model_scorer_bad_reply_and_error_propagate(spark):
    applicants = spark.createDataFrame([("U1", 1, 1)], "user_id string, income int, loan_amt int")

    def missing_grade(records):
        return [{"user_id": r["user_id"], "credit_score": 1, "grade": None} for r in records]

    def broken(records):
        raise TimeoutError("scorer did not answer")

    with pytest.raises(Exception, match="required field"):
        score_with_model(applicants, missing_grade).collect()
    with pytest.raises(Exception, match="did not answer"):
        score_with_model(applicants, broken).collect()


def test_model_scorer_chunks_are_bounded(spark):
    applicants = spark.range(50).select(F.format_string("U%d", "id").alias("user_id"),
                                        F.lit(1).alias("income"), F.lit(1).alias("loan_amt"))

    def scorer(records):
        assert len(records) <= 4
        return formula_scorer(1)(records)

    assert score_with_model(applicants.coalesce(1), scorer, chunk_size=4).count() == 50


def test_score_customers_rejects_missing_fields(spark):
    out = score_customers(_customers(spark).where("credit_score IS NULL"), 42)
    assert {r.user_id for r in out.collect()} == {"C001", "C004", "c001"}


def test_credit_model_beats_constant_on_held_out_rows(spark, data_dir):
    from ovenbird.plans import credit_model
    customers = spark.read.parquet(str(data_dir / "sf0.01" / "customers.parquet"))
    model = credit_model.fit_credit_model(customers, seed=3)
    predicted = credit_model.predictions(model, customers, seed=3)
    metrics = {r.split: r for r in credit_model.evaluate(predicted).collect()}
    test = metrics["test"]
    assert test.rows > 100
    assert test.mean_abs_error < 0.8 * test.baseline_abs_error
    scored = credit_model.score_with_fitted_model(model, customers.where("credit_score IS NULL"))
    assert scored.where("credit_score > 990").count() == 0
    assert scored.count() == customers.where(
        "credit_score IS NULL AND income IS NOT NULL AND loan_amt IS NOT NULL").count()


def test_model_scorer_times_out(spark):
    import time
    applicants = spark.createDataFrame([("U1", 1, 1)], "user_id string, income int, loan_amt int")

    def slow(records):
        time.sleep(5)
        return formula_scorer(1)(records)

    with pytest.raises(Exception, match="no answer within"):
        score_with_model(applicants, slow, timeout=0.5).collect()


def test_command_line_runs_daily_etl(spark, folder):
    from ovenbird.__main__ import main
    raw = spark.createDataFrame(raw_rows(), RAW_READINGS)
    raw.write.parquet(f"{folder}/raw")
    main(["sensor-etl-daily", "--raw", f"{folder}/raw", "--warehouse", f"{folder}/wh",
          "--staged", f"{folder}/staged", "--quarantine", f"{folder}/q", "--ds", "2026-04-09",
          "--loaded-at", "2026-04-10T12:00:00"])
    assert spark.read.parquet(f"{folder}/wh").count() == 10
    main(["sensor-load-staged", "--staged", f"{folder}/staged", "--warehouse", f"{folder}/wh",
          "--quarantine", f"{folder}/q2", "--loaded-at", "2026-04-11T12:00:00"])
    assert spark.read.parquet(f"{folder}/wh").count() == 20
