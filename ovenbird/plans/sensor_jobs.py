"""Sensor ETL jobs: land, stage, load — daily, as a backfill, or from staged files.

The daily job follows the original three steps for one run date:

1. ensure the warehouse table exists;
2. keep the run date's normal readings (temperature present and below 100 °C),
   add Fahrenheit and stage them as CSV with a header under ``ds=<date>``;
3. narrow the same readings to the warehouse types, give each an id above the
   current maximum and a load time, and append in one job.

Normal rows that cannot be loaded (unparseable time, sensor id over 50
characters) go to a quarantine folder instead of failing the load.  Loading the
same date twice appends it twice, as a plain append does.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.functions.temperature import fahrenheit, to_float
from ovenbird.operators.identity import next_id_after, with_identity
from ovenbird.operators.readings import (RECORD_KEY, filter_normal, loadable, unloadable_normal,
                                         with_reading_time)
from ovenbird.operators.sizing import tasks_for
from ovenbird.operators.staged import audit_staged_files, parse_staged_lines
from ovenbird.plans.sensor_reports import latest_run_date
from ovenbird.schemas import (SENSOR_ID_MAX_CHARS, SENSOR_READINGS, SENSOR_READINGS_DDL,
                              STAGED_COLUMNS, STAGED_READING)
from ovenbird.session import work_folder
from ovenbird.sources.files import (STAGED_CSV_OPTIONS, date_folder, read_landed, read_staged,
                                    scan_landed, write_landed, write_staged)
from ovenbird.sources.tables import (append_rows, conform, ensure_catalog_table, ensure_table,
                                     load_table, table_path)

# Load time used when a job is run without one, so that results are reproducible.
DEFAULT_LOADED_AT = datetime(2026, 5, 5, 0, 0, 0, tzinfo=timezone.utc)


def staged_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged, bad_time) from raw readings.

    ``staged`` holds the normal readings with a parseable time as the five staged
    columns plus ``ds``; ``bad_time`` the normal readings whose time does not parse.
    """
    timed = with_reading_time(filter_normal(raw))
    staged = (timed.where(F.col("reading_time").isNotNull())
              .select("sensor_id", F.col("reading_time").alias("timestamp"), "temperature",
                      "status", fahrenheit("temperature").alias("temperature_f"), "ds"))
    bad_time = (timed.where(F.col("reading_time").isNull())
                .drop("reading_time").withColumn("reason", F.lit("bad_time")))
    return staged, bad_time


def dates_without_staged_rows(raw: DataFrame, staged: DataFrame) -> list[str]:
    """Run dates of ``raw`` that keep no row in ``staged`` (at most one row per date is read)."""
    missing = raw.select("ds").distinct().join(staged.select("ds").distinct(), "ds", "left_anti")
    return sorted(r.ds.isoformat() for r in missing.where("ds IS NOT NULL").collect())


def stage_dates(staged: DataFrame, root: str, empty_dates: list[str],
                compression: str = "none") -> None:
    """Write staged CSV per run date in one job, replacing only the dates written.

    Each of ``empty_dates`` (dates that keep no row) gets a header-only file that
    replaces whatever that date held before.
    """
    spark, options = staged.sparkSession, STAGED_CSV_OPTIONS | {"compression": compression}
    (staged.select(*STAGED_COLUMNS, "ds")
     .write.mode("overwrite").options(**options)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ds").csv(root))
    empty = spark.createDataFrame([], STAGED_READING)
    for ds in empty_dates:
        empty.write.mode("overwrite").options(**options).csv(date_folder(root, ds))


def _start_id(spark: SparkSession, warehouse: str, after_id: int) -> int:
    return max(after_id, next_id_after(spark.read.parquet(warehouse)))


def _with_load_time(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    return conform(rows, SENSOR_READINGS,
                   defaults={"created_at": F.lit(loaded_at).cast("timestamp")})


def warehouse_batch(staged: DataFrame, start_id: int, loaded_at: datetime) -> DataFrame:
    """Staged rows as warehouse rows with ids start_id + 1, ... and created_at = loaded_at."""
    shaped = staged.select("sensor_id", "timestamp",
                           to_float("temperature").alias("temperature_c"),
                           to_float("temperature_f").alias("temperature_f"))
    return _with_load_time(with_identity(shaped, start=start_id), loaded_at)


def split_long_ids(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged readings whose sensor id fits the warehouse column, and the others with a reason."""
    too_long = F.coalesce(F.length("sensor_id") > SENSOR_ID_MAX_CHARS, F.lit(False))
    return staged.where(~too_long), staged.where(too_long).withColumn(
        "reason", F.lit("long_sensor_id"))


def _numbered(raw: DataFrame, start: int) -> DataFrame:
    """Loadable readings with ids in order of run date, file and position.

    One range shuffle, checkpointed, serves the ids, the staged files and the append.
    """
    kept = loadable(raw).select(*RECORD_KEY, "ds", "sensor_id", "reading_time", "temperature",
                                "status")
    return with_identity(kept, ["ds", *RECORD_KEY], start=start, partitions=tasks_for(kept))


def _as_staged(numbered: DataFrame) -> DataFrame:
    return numbered.select("sensor_id", F.col("reading_time").alias("timestamp"), "temperature",
                           "status", fahrenheit("temperature").alias("temperature_f"), "ds")


def _as_warehouse(numbered: DataFrame, loaded_at: datetime) -> DataFrame:
    """Warehouse rows taken from the readings themselves, so their text is exactly as delivered."""
    rows = numbered.select("id", "sensor_id", F.col("reading_time").alias("timestamp"),
                           to_float("temperature").alias("temperature_c"),
                           to_float(fahrenheit("temperature")).alias("temperature_f"))
    return _with_load_time(rows, loaded_at)


def run_sensor_etl_daily(spark: SparkSession, raw: DataFrame, warehouse: str, staged_root: str,
                         quarantine_root: str, ds: str, loaded_at: datetime,
                         after_id: int = 0) -> DataFrame:
    """Run the ETL for run date ``ds``; returns the rows appended to ``warehouse``.

    Ids follow the table's largest one, or ``after_id`` where that is larger.
    """
    ensure_table(spark, warehouse, SENSOR_READINGS)
    day = raw.where(F.col("ds") == F.lit(ds).cast("date"))
    numbered = _numbered(day, _start_id(spark, warehouse, after_id))
    write_staged(_as_staged(numbered).drop("ds"), staged_root, ds, options=STAGED_CSV_OPTIONS)
    unloadable_normal(day).write.mode("overwrite").parquet(date_folder(quarantine_root, ds))
    batch = _as_warehouse(numbered, loaded_at)
    append_rows(batch, warehouse)
    return batch


def run_sensor_etl_backfill(spark: SparkSession, raw: DataFrame, warehouse: str,
                            staged_root: str, quarantine_root: str,
                            loaded_at: datetime, after_id: int = 0) -> DataFrame:
    """Run the daily ETL for every run date in ``raw``, in one distributed pass.

    Every date is staged (header-only when it keeps no row); all loadable rows are
    appended in a single job whose ids rise with the run date, so every id of an
    earlier date is below every id of a later one.  The append commits all dates
    or none.  Returns the appended rows.
    """
    ensure_table(spark, warehouse, SENSOR_READINGS)
    numbered = _numbered(raw, _start_id(spark, warehouse, after_id))
    stage_dates(_as_staged(numbered), staged_root, dates_without_staged_rows(raw, numbered))
    (raw.transform(unloadable_normal).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(quarantine_root))
    batch = _as_warehouse(numbered, loaded_at)
    append_rows(batch, warehouse)
    return batch


def extract_land(raw: DataFrame, landing_root: str) -> DataFrame:
    """Land raw readings as JSON Lines per run date, replacing only the dates written.

    Returns the landed folder read back: sensor_id, timestamp (text), temperature,
    status and ds.
    """
    write_landed(raw, landing_root)
    return read_landed(raw.sparkSession, landing_root).select(
        "sensor_id", "timestamp", "temperature", "status", "ds")


def transform_stage(spark: SparkSession, landing_root: str, staged_root: str,
                    quarantine_root: str) -> DataFrame:
    """Stage the normal landed readings of every landed run date as gzipped CSV with a header.

    Readings whose time does not parse are quarantined.  Returns the staged folder
    read back (five staged columns plus ds).
    """
    landed = read_landed(spark, landing_root)
    staged, bad_time = staged_rows(landed)
    stage_dates(staged, staged_root, dates_without_staged_rows(landed, staged), "gzip")
    bad_time.write.mode("overwrite").parquet(quarantine_root)
    return read_staged(spark, staged_root)


def load_staged_lines(spark: SparkSession, lines: DataFrame, warehouse: str,
                      quarantine_root: str, loaded_at: datetime, after_id: int = 0) -> DataFrame:
    """Load staged CSV lines into the warehouse; returns the appended rows.

    Every valid line is loaded, with its sensor id as given, however long.

    Invalid lines are quarantined with file and line number; staged temperatures
    are narrowed as they are (not recomputed); status is dropped.  Errors raise.
    """
    ensure_table(spark, warehouse, SENSOR_READINGS)
    rows, quarantine = parse_staged_lines(lines)
    quarantine.write.mode("overwrite").parquet(quarantine_root)
    batch = warehouse_batch(rows, _start_id(spark, warehouse, after_id), loaded_at)
    append_rows(batch, warehouse)
    return batch


# -- (spark, tables_dir) entry points -----------------------------------------------------
# Jobs that only read the given tables write their outputs to a fresh folder under
# the session's checkpoint folder and return what they wrote, read back.

def sensor_extract_land_from_tables(spark, tables_dir):
    raw = load_table(spark, tables_dir, "raw_readings")
    return extract_land(raw, work_folder(spark, "landed"))


def sensor_transform_stage_from_tables(spark, tables_dir):
    raw = load_table(spark, tables_dir, "raw_readings")
    landing = work_folder(spark, "landed")
    write_landed(raw, landing)
    return transform_stage(spark, landing, work_folder(spark, "staged"),
                           work_folder(spark, "quarantine"))


def json_scan_from_tables(spark, tables_dir):
    """Land the raw readings as JSON files, then scan them with the explicit schema."""
    raw = load_table(spark, tables_dir, "raw_readings")
    landing = work_folder(spark, "landed")
    write_landed(raw, landing)
    records, bad_time = scan_landed(spark, landing)
    bad_time.write.parquet(work_folder(spark, "bad-times"))
    return records


def json_sink_from_tables(spark, tables_dir, ds=None):
    """Land one run date (by default the latest) and read the landed folder back."""
    raw = load_table(spark, tables_dir, "raw_readings")
    ds = ds or latest_run_date(raw)
    landing = work_folder(spark, "landed")
    write_landed(raw.where(F.col("ds") == F.lit(ds).cast("date")), landing)
    return read_landed(spark, landing).select("sensor_id", "timestamp", "temperature",
                                              "status", "ds")


def csv_sink_from_tables(spark, tables_dir, ds=None):
    """Stage one run date (by default the latest) as CSV and read the folder back."""
    raw = load_table(spark, tables_dir, "raw_readings")
    ds = ds or latest_run_date(raw)
    staged, _ = staged_rows(raw.where(F.col("ds") == F.lit(ds).cast("date")))
    root = work_folder(spark, "staged")
    write_staged(staged.drop("ds"), root, ds)
    return read_staged(spark, root).select(*STAGED_COLUMNS)


def csv_scan_from_tables(spark, tables_dir):
    rows, quarantine = parse_staged_lines(load_table(spark, tables_dir, "staged_lines"))
    quarantine.write.parquet(work_folder(spark, "bad-lines"))
    return rows


def staged_file_audit_from_tables(spark, tables_dir):
    return audit_staged_files(load_table(spark, tables_dir, "staged_lines"))


def row_identity_from_tables(spark, tables_dir, loaded_at=DEFAULT_LOADED_AT, start=None):
    """Ids for the normal raw records in (ds, file_name, record_no) order after the warehouse's max."""
    raw = load_table(spark, tables_dir, "raw_readings")
    if start is None:
        start = next_id_after(load_table(spark, tables_dir, "sensor_readings"))
    normal = filter_normal(raw).select("file_name", "record_no", "ds")
    with_ids = with_identity(normal, ["ds", "file_name", "record_no"], start=start,
                             partitions=tasks_for(normal))
    return with_ids.select("id", "file_name", "record_no", "ds",
                           F.lit(loaded_at).cast("timestamp").alias("created_at"))


def ensure_table_from_tables(spark, tables_dir):
    """Define the warehouse table over the given rows, twice; the second time changes nothing."""
    path = table_path(tables_dir, "sensor_readings")
    name = f"sensor_readings_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    ensure_catalog_table(spark, name, SENSOR_READINGS_DDL, path)
    return ensure_catalog_table(spark, name, SENSOR_READINGS_DDL, path)


def staged_quarantine_from_tables(spark, tables_dir):
    """Staged lines the loader rejects, with file, line number and reason."""
    _, quarantine = parse_staged_lines(load_table(spark, tables_dir, "staged_lines"))
    return quarantine
