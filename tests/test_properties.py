"""Property tests: column functions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ovenbird.functions import credit_score, income_bonus, keyed_draw, parse_reading_time

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _strict(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


times = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1))
    .map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.text(alphabet="0123456789-: T/.", min_size=0, max_size=22),
    st.from_regex(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", fullmatch=True),
)


@SETTINGS
@given(st.lists(times, min_size=1, max_size=60))
def test_reading_time_parse_is_strict(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_reading_time("t").alias("p")).collect()]
    assert got == [_strict(t) for t in texts]


@SETTINGS
@given(st.lists(st.integers(min_value=-2**31, max_value=2**31 - 1), min_size=1, max_size=60),
       st.integers(min_value=0, max_value=10**6))
def test_score_matches_python_formula(spark, incomes, seed):
    rows = [(f"U{i}", v) for i, v in enumerate(incomes)]
    df = spark.createDataFrame(rows, "user_id string, income int")
    out = df.select("user_id", income_bonus("income").alias("b"),
                    credit_score(F.col("income"), keyed_draw("user_id", seed)).alias("s")).collect()
    for (user, income), r in zip(rows, out):
        draw = 300 + int(hashlib.md5(f"{seed}:{user}".encode()).hexdigest()[:8], 16) % 301
        assert r.b == (income // 1000) * 10
        assert r.s == min(draw + (income // 1000) * 10, 990)
