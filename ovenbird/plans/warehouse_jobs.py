"""Bring the warehouse table in line with everything that was ever delivered.

The daily loads append: a file delivered twice or a load run twice leaves a reading in the
table twice, and a file that was missed stays missing.  Catching up reads the table, all
staged lines and all raw readings, and writes a table that holds each reading once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.operators.identity import next_id_after, with_identity
from ovenbird.operators.readings import loadable, to_warehouse_rows, unloadable_normal
from ovenbird.operators.staged import classify_lines
from ovenbird.functions.temperature import to_float
from ovenbird.plans.sensor_jobs import DEFAULT_LOADED_AT, split_long_ids
from ovenbird.schemas import SENSOR_READINGS
from ovenbird.session import work_folder
from ovenbird.sources.tables import conform, ensure_table, load_table, replace_table, table_path

READING = ["sensor_id", "timestamp", "temperature_c", "temperature_f"]


def staged_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of staged lines, whatever their file's header says.

    An empty sensor id means none.  Quarantined lines keep their text and have a reason.
    """
    parsed = classify_lines(lines)
    named = F.when(F.col("sensor_id") != "", F.col("sensor_id"))
    fitting, too_long = split_long_ids(parsed.where("kind = 'valid'").withColumn("sensor_id", named))
    readings = fitting.select("sensor_id", "timestamp", to_float("temperature").alias("temperature_c"),
                              to_float("temperature_f").alias("temperature_f"))
    columns = ["file_name", "line_no", "ds", "line"]
    malformed = parsed.where("kind = 'rejected'").select(*columns, F.lit("malformed").alias("reason"))
    return readings, malformed.unionByName(too_long.select(*columns, "reason"))


def catch_up(spark: SparkSession, source: str, lines: DataFrame, raw: DataFrame,
             staged_quarantine: str, raw_quarantine: str, loaded_at: datetime,
             target: str | None = None) -> DataFrame:
    """Replace the warehouse table by one that holds every reading once; returns it.

    Readings are the same when sensor, time and both temperatures are, NULL being equal to
    NULL.  A reading that the table has keeps its smallest id and that row's load time;
    the others get ids after the largest one, in order of their values, and ``loaded_at``.
    Running it again on the result changes nothing.  Staged lines and normal raw readings
    that can't be loaded are written to the two quarantine folders.
    """
    ensure_table(spark, source, SENSOR_READINGS)
    table = spark.read.parquet(source)
    staged, bad_lines = staged_readings(lines)
    bad_lines.write.mode("overwrite").parquet(staged_quarantine)
    unloadable_normal(raw).write.mode("overwrite").parquet(raw_quarantine)
    nothing = F.lit(None).cast("struct<id: bigint, created_at: timestamp>").alias("held")
    delivered = staged.unionByName(to_warehouse_rows(loadable(raw))).select(*READING, nothing)
    held = table.select(*READING, F.struct("id", "created_at").alias("held"))
    # Grouping takes NULLs as equal, and repeats are put together before they are shuffled.
    merged = held.unionByName(delivered).groupBy(*READING).agg(F.min("held").alias("held"))
    folder = work_folder(spark, "merged-readings")
    merged.write.parquet(folder)
    readings = spark.read.parquet(folder)
    known = readings.where("held IS NOT NULL").select("held.id", *READING, "held.created_at")
    new = with_identity(readings.where("held IS NULL").select(*READING), READING,
                        start=next_id_after(table))
    loaded = conform(new, SENSOR_READINGS,
                     defaults={"created_at": F.lit(loaded_at).cast("timestamp")})
    replace_table(conform(known, SENSOR_READINGS).unionByName(loaded), target or source)
    return spark.read.parquet(target or source)


def warehouse_catch_up_from_tables(spark, tables_dir, loaded_at=DEFAULT_LOADED_AT):
    return catch_up(spark, table_path(tables_dir, "sensor_readings"),
                    load_table(spark, tables_dir, "staged_lines"),
                    load_table(spark, tables_dir, "raw_readings"),
                    work_folder(spark, "quarantine-staged"), work_folder(spark, "quarantine-raw"),
                    loaded_at, work_folder(spark, "sensor_readings"))
