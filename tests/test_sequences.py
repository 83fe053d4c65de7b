"""Ordered-data reports and jobs against plain loops, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ovenbird.operators.identity import with_identity
from ovenbird.operators.mutations import KeyConflictError
from ovenbird.operators.ordering import with_runs
from ovenbird.operators.validation import ContractError
from ovenbird.plans import credit_history, credit_jobs, sensor_sequences, warehouse_jobs
from ovenbird.schemas import CUSTOMERS, RAW_READINGS, SENSOR_READINGS
from ovenbird.sources.tables import load_table

ARRIVED = dt.datetime(2026, 4, 10, 9, 5, tzinfo=dt.timezone.utc)
START = dt.datetime(2026, 4, 9, 23, 0)
REQUEST = "request_id long, batch_id long, received_at timestamp, body string"
REPLY = "batch_id long, reply_no int, received_at timestamp, user_id string, credit_score long, grade string"


def at(minutes):
    return ARRIVED + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def readings():
    """One sensor has most readings; some share a time, and some files are given twice."""
    rng = random.Random(8)
    rows = []
    for n in range(3000):
        sensor = "SENSOR_1" if rng.random() < 0.8 else rng.choice(["a", "A", " a", None])
        time = START + dt.timedelta(seconds=rng.randrange(6000))
        rows.append((f"sensor_data_20260409_{n % 7}.json", n, dt.date(2026, 4, 9), ARRIVED, sensor,
                     f"{time:%Y-%m-%d %H:%M:%S}" if n % 50 else "n/a",
                     rng.choice([99.9, 100.0, 140.5, 20.0, None, float("nan")]), "on"))
    return rows + rows[:200]


def in_time(readings):
    kept = {r[:2]: r for r in readings if r[4] and r[5] != "n/a" and r[6] is not None and r[6] == r[6]}
    return sorted(kept.values(), key=lambda r: (r[4], r[5], r[0], r[1]))


def test_episodes_equal_a_loop(spark, readings):
    want = []
    for sensor, rows in groupby(in_time(readings), key=lambda r: r[4]):
        number, hot = 0, []
        for row in [*rows, None]:
            if row and row[6] >= 100:
                hot.append(row)
            elif hot:
                number += 1
                want.append((sensor, number, hot[0][5], hot[-1][5], len(hot), max(r[6] for r in hot),
                             row and row[5]))
                hot = []
    got = sensor_sequences.overheat_episodes(spark.createDataFrame(readings, RAW_READINGS)).collect()
    text = lambda t: t and f"{t:%Y-%m-%d %H:%M:%S}"
    assert sorted((r[0], r[1], text(r[2]), text(r[3]), r[4], r[5], text(r[6])) for r in got) == want
    assert sensor_sequences.overheat_episodes(spark.createDataFrame([], RAW_READINGS)).count() == 0


def test_a_sensor_with_most_readings_is_spread_over_tasks(spark, readings):
    records = sensor_sequences.timed_records(spark.createDataFrame(readings, RAW_READINGS))
    placed = with_identity(records, sensor_sequences.IN_TIME, id_column="place", partitions=8)
    hot = with_runs(placed, F.col("temperature") >= 100).where("sensor_id = 'SENSOR_1'")
    sizes = [r["count"] for r in hot.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < sum(sizes) / 3


def test_hot_time_covers_the_day(spark, readings):
    got = {(r.sensor_id, str(r.reading_date)): r for r in
           sensor_sequences.hot_time(spark.createDataFrame(readings, RAW_READINGS)).collect()}
    days = {k: list(v) for k, v in groupby(in_time(readings), key=lambda r: (r[4], r[5][:10]))}
    assert set(got) == set(days)
    for key, rows in days.items():
        first, last = (dt.datetime.fromisoformat(r[5]) for r in (rows[0], rows[-1]))
        assert got[key].observed_seconds == (last - first).total_seconds()
        assert 0 <= got[key].hot_seconds <= got[key].observed_seconds
        assert got[key].readings == len(rows)


def test_catching_up_twice_adds_nothing(spark, readings, folder):
    held = [(5, "a", START, 20.0, 68.0, ARRIVED), (9, "a", START, 20.0, 68.0, None), (7, None, None, None, None, None)]
    spark.createDataFrame(held, SENSOR_READINGS).write.parquet(f"{folder}/table")
    lines = ["sensor_id,timestamp,temperature,status,temperature_f", "a,2026-04-09 23:00:00,20.0,on,68.0\r",
             ",2026-04-01 00:00:00,1.0,on,33.8", "a,never,1.0,on,33.8", f"{'x' * 51},2026-04-01 00:00:00,1.0,on,33.8"]
    staged = spark.createDataFrame([("f.csv", i + 1, dt.date(2026, 4, 1), line) for i, line in enumerate(lines)],
                                   "file_name string, line_no int, ds date, line string")
    raw = spark.createDataFrame(readings, RAW_READINGS)

    def run(when):
        out = warehouse_jobs.catch_up(spark, f"{folder}/table", staged, raw, f"{folder}/bad-lines",
                                      f"{folder}/bad-raw", when)
        return sorted(map(str, out.collect()))

    first = run(ARRIVED)
    assert run(at(60)) == first
    table = spark.read.parquet(f"{folder}/table")
    assert table.where("id = 5").count() == 1 and table.where("id = 9").count() == 0
    assert table.select("id").distinct().count() == table.count()
    assert {r.reason for r in spark.read.parquet(f"{folder}/bad-lines").collect()} == {"malformed", "long_sensor_id"}
    assert spark.read.parquet(f"{folder}/bad-raw").count() > 0


def test_open_versions_are_the_present_scores(spark, data_dir, folder):
    tables = str(data_dir / "odd")
    customers, replies = (load_table(spark, tables, t) for t in ("customers", "score_replies"))
    history = credit_history.score_history(customers, replies)
    now = credit_jobs.apply_replies(spark, f"{tables}/customers.parquet", replies, f"{folder}/now")
    columns = ["user_id", "credit_score", "grade"]
    assert history.where("valid_to IS NULL").select(columns).exceptAll(now.select(columns)).count() == 0
    assert history.where("valid_to IS NULL").count() == now.count()


def body(user, income="5000"):
    return f'{{"user_id": "{user}", "income": {income}, "loan_amt": 1}}'


@pytest.fixture()
def customers(spark, folder):
    rows = [("old", 1, 1, 500, "C", ARRIVED), ("other", 2, 2, None, None, None)]
    spark.createDataFrame(rows, CUSTOMERS).write.parquet(f"{folder}/customers")
    return f"{folder}/customers"


def test_upserting_twice_changes_nothing(spark, customers, folder):
    requests = spark.createDataFrame(
        [(1, 1, at(0), body("old")), (2, 1, at(0), body("new")), (3, 2, at(1), body("new", "70000")),
         (4, 3, at(2), body("old")), (5, 3, at(2), body("bad", "3000000000")), (6, 4, at(3), body("old") + "] junk")], REQUEST)
    first = credit_jobs.upsert_requests(spark, customers, requests, rejected=f"{folder}/rejected").collect()
    rows = {r.user_id: r for r in first}
    assert set(rows) == {"old", "new", "other"}
    assert (rows["new"].income, rows["old"].income, rows["other"].credit_score) == (70000, 5000, None)
    assert rows["old"].created_at == ARRIVED.replace(tzinfo=None)
    assert {(r.batch_id, *r.reasons) for r in spark.read.parquet(f"{folder}/rejected").collect()} == {(3, "income"), (4, "body")}
    again = credit_jobs.upsert_requests(spark, customers, requests, loaded_at=at(99))
    assert sorted(again.collect()) == sorted(first)


@pytest.mark.parametrize(("bodies", "error"), [
    ([body("x"), '{"user_id": "y"}'], ContractError), ([body("x"), body("y") + "] junk"], ContractError),
    ([body("x"), body("y", "-900000000000")], ContractError), ([body("x"), body("x")], KeyConflictError)])
def test_a_faulty_request_fails_the_insert(spark, customers, bodies, error):
    requests = spark.createDataFrame([(i, 1, at(0), b) for i, b in enumerate(bodies)], REQUEST)
    before = sorted(map(str, spark.read.parquet(customers).collect()))
    with pytest.raises(error):
        credit_jobs.insert_request_batch(spark, customers, requests, 1)
    assert sorted(map(str, spark.read.parquet(customers).collect())) == before


def test_a_score_beyond_int_fails_the_update(spark, customers):
    rows = [(1, 1, at(0), "old", 1 << 40, "A"), (1, 2, at(0), "old", 700, "B"), (2, 1, at(1), "unknown", 1 << 40, "A"), (2, 2, at(1), "old", 710, "B")]
    replies = spark.createDataFrame(rows, REPLY)
    with pytest.raises(ContractError):
        credit_jobs.apply_reply_batch(spark, customers, replies, 1)
    updated = credit_jobs.apply_reply_batch(spark, customers, replies, 2)
    assert {r.user_id: r.credit_score for r in updated.collect()} == {"old": 710, "other": None}


def test_bodies_are_parsed_once_for_each_use(spark, data_dir):
    from ovenbird.operators.validation import coerce_requests
    requests = load_table(spark, str(data_dir / "sf0.001"), "score_requests")
    plan = coerce_requests(requests).where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") <= 10


def test_episodes_and_held_time_go_on_over_hours(spark):
    # Readings made up for the test: hot from 10:50 to 13:10, with no reading from 12:00 to 12:59.
    times = {"10:10": 20.0, "10:50": 120.0, "11:20": 150.0, "11:40": 110.0, "13:10": 130.0, "14:00": 20.0,
             "14:30": 105.0}
    raw = spark.createDataFrame([("f.json", n, dt.date(2026, 4, 9), ARRIVED, "s", f"2026-04-09 {t}:00", c, "on")
                                 for n, (t, c) in enumerate(times.items())], RAW_READINGS)
    got = sorted(sensor_sequences.overheat_episodes(raw).collect())
    assert [(r.episode_no, f"{r.started_at:%H:%M}", f"{r.last_hot_at:%H:%M}", r.readings, r.peak_c,
             r.recovered_at and f"{r.recovered_at:%H:%M}") for r in got] == [
        (1, "10:50", "13:10", 4, 150.0, "14:00"), (2, "14:30", "14:30", 1, 105.0, None)]
    day = sensor_sequences.hot_time(raw).first()
    assert (day.readings, day.observed_seconds, day.hot_seconds) == (7, 260 * 60, 190 * 60)
    assert day.avg_c == pytest.approx((20 * 40 + 120 * 30 + 150 * 20 + 110 * 90 + 130 * 50 + 20 * 30) / 260)


def test_hours_of_one_sensor_are_dealt_to_several_tasks_once(spark, readings, capsys):
    raw = spark.createDataFrame(readings, RAW_READINGS)
    for report in (sensor_sequences.hot_time, sensor_sequences.overheat_episodes):
        report(raw).explain()
        plan = capsys.readouterr().out
        assert "hashpartitioning(sensor_id" in plan and "rangepartitioning" not in plan
        assert "hashpartitioning(file_name" not in plan
