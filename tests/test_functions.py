"""Column functions against golden values and boundary cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ovenbird.functions import (credit_grade, credit_score, fahrenheit, income_bonus, is_anomaly,
                                is_missing, is_normal, keyed_draw, parse_reading_time,
                                run_date_from_file_name, to_float, utc_date)
from ovenbird.functions.timetext import format_reading_time

# Celsius -> Fahrenheit pairs recorded from earlier runs of the transform step.
GOLDEN_F = [
    (25.03, 77.054), (54.32, 129.776), (56.28, 133.304), (37.55, 99.59),
    (72.84, 163.11200000000002), (54.85, 130.73000000000002), (53.86, 128.948),
    (63.37, 146.066), (66.26, 151.26800000000003), (92.0, 197.6), (77.82, 172.076),
    (21.84, 71.312), (77.88, 172.184), (99.53, 211.154), (55.54, 131.97199999999998),
]


def test_fahrenheit_matches_golden_doubles_exactly(spark):
    df = spark.createDataFrame([(c,) for c, _ in GOLDEN_F], "c double")
    got = [r.f for r in df.select(fahrenheit("c").alias("f")).collect()]
    assert got == [f for _, f in GOLDEN_F]


def test_fahrenheit_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "c double")
    got = [r.f for r in df.select(fahrenheit("c").alias("f")).collect()]
    assert got[0] is None and math.isnan(got[1])


@pytest.mark.parametrize("value,normal,anomaly,missing", [
    (100.0, False, True, False), (99.999999, True, False, False), (-40.0, True, False, False),
    (100.02, False, True, False), (10000.0, False, True, False), (None, False, False, True),
    (float("nan"), False, False, True), (99.53, True, False, False),
])
def test_temperature_classes(spark, value, normal, anomaly, missing):
    df = spark.createDataFrame([(value,)], "t double")
    row = df.select(is_normal("t").alias("n"), is_anomaly("t").alias("a"),
                    is_missing("t").alias("m")).first()
    assert (row.n, row.a, row.m) == (normal, anomaly, missing)


def test_narrowing_happens_after_filter(spark):
    df = spark.createDataFrame([(99.999999,)], "t double")
    row = df.where(is_normal("t")).select(to_float("t").alias("f")).first()
    assert row.f == 100.0


@pytest.mark.parametrize("income,bonus", [
    (999, 0), (1000, 10), (40000, 400), (-1500, -20), (-1, -10), (0, 0), (None, None)])
def test_income_bonus_floors(spark, income, bonus):
    df = spark.createDataFrame([(income,)], "income int")
    assert df.select(income_bonus("income").alias("b")).first().b == bonus


def test_keyed_draw_known_values(spark):
    df = spark.createDataFrame([("C001",), ("C002",), ("C003",)], "user_id string")
    got = [r.d for r in df.select(keyed_draw("user_id", 42).alias("d")).collect()]
    assert got == [341, 577, 504]


def test_keyed_draw_covers_range_and_ignores_partitioning(spark):
    ids = spark.range(3000).select(F.format_string("C%d", "id").alias("user_id"))
    one = ids.coalesce(1).select("user_id", keyed_draw("user_id", 7).alias("d"))
    many = ids.repartition(13).select("user_id", keyed_draw("user_id", 7).alias("d"))
    assert sorted(one.collect()) == sorted(many.collect())
    stats = one.agg(F.min("d"), F.max("d")).first()
    assert (stats[0], stats[1]) == (300, 600)


@pytest.mark.parametrize("income,draw,score,grade", [
    (999, 300, 300, "C"), (1000, 589, 599, "C"), (1000, 590, 600, "B"),
    (10000, 600, 700, "B"), (20000, 599, 799, "B"), (20000, 600, 800, "A"),
    (40000, 600, 990, "A"), (-1500, 300, 280, "C"), (None, 500, None, None),
])
def test_score_and_grade_boundaries(spark, income, draw, score, grade):
    df = spark.createDataFrame([(income, draw)], "income int, draw int")
    row = df.select(credit_score(F.col("income"), F.col("draw")).alias("s")).select(
        "s", credit_grade("s").alias("g")).first()
    assert (row.s, row.g) == (score, grade)


@pytest.mark.parametrize("text,expected", [
    ("2026-04-10 09:00:03", dt.datetime(2026, 4, 10, 9, 0, 3)),
    ("2026-02-30 09:00:03", None), ("2026-04-10T09:00:03", None), ("2026/04/10 09:00:03", None),
    ("2026-04-10 09:00:03.5", None), ("2026-4-10 9:00:03", None), ("2026-04-10 24:00:00", None),
    ("2026-04-10 09:00:60", None), (" 2026-04-10 09:00:03", None), ("2026-04-10 09:00:3 ", None),
    ("", None), (None, None), ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
])
def test_strict_reading_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_reading_time("t").alias("p")).first()
    assert row.p == expected


def test_reading_time_round_trips_and_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-29 02:30:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # 02:30 does not exist there
        row = df.select(format_reading_time(parse_reading_time("t")).alias("x")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.x == "2026-03-29 02:30:00"


def test_run_date_from_file_name(spark):
    df = spark.createDataFrame([("sensor_data_20260409_abc.json",), ("sensor_data_2026.json",),
                                ("sensor_data_20261399_x.json",)], "f string")
    got = [r.d for r in df.select(run_date_from_file_name("f").alias("d")).collect()]
    assert got == [dt.date(2026, 4, 9), None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 9, 23, 30, tzinfo=dt.timezone.utc),)],
                               "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        got = df.select(utc_date("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2026, 4, 9)


def test_hour_start_ignores_session_zone(spark):
    from ovenbird.functions.timetext import hour_start
    df = spark.createDataFrame([("2026-03-29 02:30:59",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = df.select(hour_start(parse_reading_time("t")).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2026, 3, 29, 2, 0, 0)
