"""Table writes: ensure, append, replace, keyed update, unique insert, dense ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenbird.operators.identity import with_identity
from ovenbird.operators.mutations import KeyConflictError, insert_unique, update_by_key
from ovenbird.schemas import CUSTOMERS, SENSOR_READINGS
from ovenbird.sources.tables import append_rows, conform, ensure_table, replace_table

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _customers(spark):
    rows = [("C001", 5000, 2000, None, None, T0), ("C002", 4000, 5000, 617, "B", T0)]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_ensure_table_is_idempotent(spark, folder):
    path = f"{folder}/customers"
    assert ensure_table(spark, path, CUSTOMERS)
    replace_table(_customers(spark), path)
    assert not ensure_table(spark, path, CUSTOMERS)
    assert spark.read.parquet(path).count() == 2
    assert spark.read.parquet(path).schema.simpleString() == CUSTOMERS.simpleString().replace(
        "user_id:string", "user_id:string")


def test_update_is_not_an_upsert(spark):
    updates = spark.createDataFrame([("C001", 700, "B"), ("C999", 900, "A")],
                                    "user_id string, credit_score int, grade string")
    out = {r.user_id: r for r in update_by_key(_customers(spark), updates, "user_id",
                                               ["credit_score", "grade"]).collect()}
    assert set(out) == {"C001", "C002"}
    assert (out["C001"].credit_score, out["C001"].grade, out["C001"].income) == (700, "B", 5000)
    assert (out["C002"].credit_score, out["C002"].grade) == (617, "B")


def test_update_can_set_null(spark):
    updates = spark.createDataFrame([("C002", None, None)],
                                    "user_id string, credit_score int, grade string")
    out = update_by_key(_customers(spark), updates, "user_id", ["credit_score", "grade"])
    assert out.where("user_id = 'C002'").first().credit_score is None


def test_insert_unique_adds_rows_with_nulls(spark):
    new = spark.createDataFrame([("C003", 584, "C", T0)],
                                "user_id string, credit_score int, grade string, created_at timestamp")
    out = {r.user_id: r for r in insert_unique(_customers(spark), new, "user_id").collect()}
    assert out["C003"].income is None and out["C003"].created_at == T0.replace(tzinfo=None)


@pytest.mark.parametrize("keys", [["C003", "C001"], ["C003", "C003"], [None]])
def test_insert_unique_rejects_whole_batch(spark, keys):
    new = spark.createDataFrame([(k, 500, "C") for k in keys],
                                "user_id string, credit_score int, grade string")
    with pytest.raises(KeyConflictError):
        insert_unique(_customers(spark), new, "user_id")


def test_replace_table_may_read_its_own_target(spark, folder):
    path = f"{folder}/customers"
    replace_table(_customers(spark), path)
    current = spark.read.parquet(path)
    previous = replace_table(current.where("user_id = 'C001'"), path)
    assert previous is not None
    assert [r.user_id for r in spark.read.parquet(path).collect()] == ["C001"]


def test_append_twice_gives_distinct_ids(spark, folder):
    path = f"{folder}/readings"
    ensure_table(spark, path, SENSOR_READINGS)
    batch = spark.createDataFrame(
        [(f"SENSOR_{i}", dt.datetime(2026, 4, 10, 9, 0, 3), 25.0 + i, 77.0) for i in range(8)],
        "sensor_id string, timestamp timestamp_ntz, temperature_c float, temperature_f float")
    for _ in range(2):
        start = spark.read.parquet(path).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        rows = with_identity(batch, None, start=start)
        append_rows(conform(rows, SENSOR_READINGS, defaults={"created_at": F.lit(T0)}), path)
    table = spark.read.parquet(path)
    assert table.count() == 16 and table.select("id").distinct().count() == 16
    assert sorted(r.id for r in table.collect()) == list(range(1, 17))


def test_varchar_limit_rejects_batch(spark, folder):
    path = f"{folder}/readings"
    ensure_table(spark, path, SENSOR_READINGS)
    long_id = "S" * 51
    batch = spark.createDataFrame([(1, long_id)], "id long, sensor_id string")
    with pytest.raises(Exception, match="too long"):
        append_rows(conform(batch, SENSOR_READINGS, max_chars={"sensor_id": 50}), path)
    assert spark.read.parquet(path).count() == 0


def test_identity_is_dense_ordered_and_partition_free(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("a"), (F.col("id") * 13 % 5000).alias("b"))
    one = with_identity(df.coalesce(1), ["a", "b"], start=100)
    many = with_identity(df.repartition(11), ["a", "b"], start=100, partitions=6)
    for out in (one, many):
        rows = sorted(out.collect(), key=lambda r: r.id)
        assert [r.id for r in rows] == list(range(101, 5101))
        keys = [(r.a, r.b) for r in rows]
        assert keys == sorted(keys)


def test_failed_replacement_leaves_the_table(spark, folder):
    path = f"{folder}/customers"
    replace_table(_customers(spark), path)
    failing = spark.read.parquet(path).withColumn(
        "grade", F.when(F.col("user_id") == "C002", F.raise_error(F.lit("load failed")))
        .otherwise(F.col("grade")))
    with pytest.raises(Exception, match="load failed"):
        replace_table(failing, path)
    assert sorted(r.user_id for r in spark.read.parquet(path).collect()) == ["C001", "C002"]


def test_failed_truncate_reload_keeps_old_rows(spark, folder):
    from ovenbird.plans.credit_jobs import truncate_reload
    path = f"{folder}/customers"
    replace_table(_customers(spark), path)
    bad = spark.createDataFrame([("N1", 1, 1)], "user_id string, income int, loan_amt int").withColumn(
        "income", F.raise_error(F.lit("reload failed")).cast("int"))
    with pytest.raises(Exception, match="reload failed"):
        truncate_reload(spark, path, bad)
    assert spark.read.parquet(path).count() == 2
