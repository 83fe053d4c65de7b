"""Reports on the course of a sensor's readings: episodes, time spent too hot, revisions.

Readings are taken in order of reading time across files and run dates, so a late file
counts as if it had come in time.  One sensor may hold a large share of all readings;
its readings are dealt out by the hour, so that they are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ovenbird.functions.temperature import NORMAL_LIMIT_C
from ovenbird.functions.timetext import utc_date
from ovenbird.operators.readings import (RECORD_KEY, distinct_records, filter_normal,
                                         with_reading_time)
from ovenbird.sources.tables import load_table

IN_TIME = ["sensor_id", "reading_time", *RECORD_KEY]
HOUR = ["sensor_id", "hour"]
HELD = ["observed_seconds", "hot_seconds", "weighted"]


def timed_records(raw: DataFrame, *more: str, by_hour: bool = False) -> DataFrame:
    """Each delivered record once that has a sensor, a reading time and a temperature.

    With ``by_hour`` each has the number of its clock hour, and a sensor's records of an
    hour are in one task.
    """
    present = raw.where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull()
                        & ~F.isnan("temperature"))
    timed = (with_reading_time(present).where(F.col("reading_time").isNotNull())
             .select(*IN_TIME, "temperature", *more))
    if not by_hour:
        return distinct_records(timed)
    hour = F.unix_date(F.to_date("reading_time")) * 24 + F.hour("reading_time")
    # Joins on the hour would add this filter to one side only, which then shuffles by itself.
    return distinct_records(timed.withColumn("hour", hour).where(F.col("hour").isNotNull()), by=HOUR)


def _in_hour() -> WindowSpec:
    return Window.partitionBy(*HOUR).orderBy("reading_time", *RECORD_KEY)


def overheat_episodes(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Unbroken runs of readings at or above ``limit``, one row each.

    ``episode_no`` counts a sensor's episodes from 1.  ``recovered_at`` is the time of the
    first normal reading afterwards, NULL while there is none.

    Runs are found within each hour; those that touch its ends are then joined to their
    neighbours with the help of one row for each hour.
    """
    near = _in_hour()
    steps = timed_records(raw, by_hour=True).withColumn("hot", F.col("temperature") >= limit)
    steps = steps.select(*HOUR, "reading_time", "temperature", "hot",
                         F.lag("hot").over(near).alias("was_hot"),
                         F.lead("hot").over(near).alias("stays_hot"),
                         F.lead("reading_time").over(near).alias("next_time"),
                         *RECORD_KEY)
    begins = F.col("hot") & ~F.coalesce("was_hot", F.lit(False))
    steps = steps.withColumn("run", F.sum(begins.cast("long")).over(
        near.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = steps.where("hot").groupBy(*HOUR, "run").agg(
        F.min("reading_time").alias("started_at"), F.max("reading_time").alias("last_hot_at"),
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("peak_c"),
        F.max(F.when(~F.col("stays_hot"), F.col("next_time"))).alias("recovered_at"),
        F.bool_or(F.col("stays_hot").isNull()).alias("open"))
    hours = steps.groupBy(*HOUR).agg(
        F.min("reading_time").alias("first_time"), F.max("run").alias("runs"),
        F.bool_or(F.col("was_hot").isNull() & F.col("hot")).alias("first_hot"),
        F.bool_or(F.col("stays_hot").isNull() & F.col("hot")).alias("last_hot"))
    by_hour = Window.partitionBy("sensor_id").orderBy("hour")
    goes_on = F.col("first_hot") & F.coalesce(F.lag("last_hot").over(by_hour), F.lit(False))
    hours = hours.select(*HOUR, "runs", goes_on.cast("long").alias("carried"),
                         F.when(~F.lead("first_hot").over(by_hour),
                                F.lead("first_time").over(by_hour)).alias("cool_at"))
    earlier = F.sum(F.col("runs") - F.col("carried")).over(
        by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*HOUR, "cool_at", (F.coalesce(earlier, F.lit(0)) - F.col("carried"))
                         .alias("earlier"))
    return (runs.join(hours, HOUR)
            .groupBy("sensor_id", (F.col("earlier") + F.col("run")).alias("episode_no"))
            .agg(F.min("started_at").alias("started_at"), F.max("last_hot_at").alias("last_hot_at"),
                 F.sum("readings").alias("readings"), F.max("peak_c").alias("peak_c"),
                 F.max(F.when(F.col("open"), F.col("cool_at")).otherwise(F.col("recovered_at")))
                 .alias("recovered_at")))


def _seconds(start: str, end: str) -> Column:
    return F.coalesce(F.timestamp_diff("SECOND", F.col(start), F.col(end)), F.lit(0)).cast("long")


def _held(readings: Column, limit: float) -> list[Column]:
    """Sums over temperatures and the seconds they were held: all, too hot, weighted."""
    held, temperature = F.col("held"), F.col("temperature")
    return [readings.alias("readings"), F.sum("held").alias("observed_seconds"),
            F.sum(F.when(temperature >= limit, held).otherwise(0)).alias("hot_seconds"),
            F.sum(F.when(held > 0, temperature * held)).alias("weighted")]


def hot_time(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Per sensor and day: how long it was observed and too hot, and its mean temperature over time.

    A temperature holds until the next reading of the same day, so readings that are
    unevenly spaced weigh by the time they stand for.  Each hour is summed up by itself,
    then the time from its last reading to the next hour's first one is added.
    """
    records = timed_records(raw, by_hour=True)
    timed = (records.withColumn("next_time", F.lead("reading_time").over(_in_hour()))
             .withColumn("held", _seconds("reading_time", "next_time")))
    last = F.when(F.col("next_time").isNull(), F.col("temperature"))
    hours = timed.groupBy(*HOUR).agg(
        *_held(F.count(F.lit(1)), limit), F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"), F.max(last).alias("temperature"))
    hours = hours.withColumn("reading_date", F.to_date("first_time"))
    by_hour = Window.partitionBy("sensor_id", "reading_date").orderBy("hour")
    gaps = (hours.withColumn("next_time", F.lead("first_time").over(by_hour))
            .withColumn("held", _seconds("last_time", "next_time")))
    inner = gaps.select("sensor_id", "reading_date", "temperature", "held", "readings",
                        *[F.col(c).alias(f"_{c}") for c in HELD])
    days = inner.groupBy("sensor_id", "reading_date").agg(
        *_held(F.sum("readings"), limit), *[F.sum(f"_{c}").alias(f"_{c}") for c in HELD])
    total = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in HELD}
    return days.select("sensor_id", "reading_date", "readings",
                       total["observed_seconds"].alias("observed_seconds"),
                       total["hot_seconds"].alias("hot_seconds"),
                       F.try_divide(total["weighted"], total["observed_seconds"]).alias("avg_c"))


def day_revisions(raw: DataFrame) -> DataFrame:
    """Each sensor's daily figures as they were known after every day on which records arrived."""
    records = timed_records(filter_normal(raw), "arrived_at")
    arrived = (records.groupBy("sensor_id", F.to_date("reading_time").alias("reading_date"),
                               utc_date("arrived_at").alias("known_on"))
               .agg(F.count(F.lit(1)).alias("added"), F.min("temperature").alias("low"),
                    F.max("temperature").alias("high"), F.sum("temperature").alias("total")))
    # At most one row for each day of arrivals is left of a sensor's day.
    by_day = Window.partitionBy("sensor_id", "reading_date").orderBy("known_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    readings = F.sum("added").over(so_far)
    return arrived.select(
        "sensor_id", "reading_date", "known_on", F.row_number().over(by_day).alias("revision"),
        "added", readings.alias("readings"), F.min("low").over(so_far).alias("min_c"),
        F.max("high").over(so_far).alias("max_c"),
        (F.sum("total").over(so_far) / readings).alias("avg_c"))


def sensor_overheat_episodes_from_tables(spark, tables_dir):
    return overheat_episodes(load_table(spark, tables_dir, "raw_readings"))


def sensor_hot_time_from_tables(spark, tables_dir):
    return hot_time(load_table(spark, tables_dir, "raw_readings"))


def sensor_day_revisions_from_tables(spark, tables_dir):
    return day_revisions(load_table(spark, tables_dir, "raw_readings"))
