"""Reports over raw sensor readings.

Scale notes: one sensor may carry a large share of all readings, so every
per-sensor result is an aggregate with a partial (map-side) phase — counts,
min/max, averages, ``max_by`` for "latest", ``percentile_approx`` sketches —
and never a per-sensor window or a collect of one sensor's rows into one task.
Record de-duplication shuffles on (file_name, record_no), which is near-unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.functions.temperature import NORMAL_LIMIT_C, fahrenheit, is_anomaly, is_missing
from ovenbird.functions.timetext import (format_reading_time, hour_start, parse_reading_time,
                                         run_date_digits, run_date_from_file_name, utc_date)
from ovenbird.operators.readings import (RECORD_KEY, distinct_records, filter_anomalies,
                                         filter_normal, loadable, to_warehouse_rows, with_quarantine_reason,
                                         with_reading_time)
from ovenbird.schemas import SENSOR_ID_MAX_CHARS
from ovenbird.sources.tables import load_table

RAW_COLUMNS = ["file_name", "record_no", "ds", "arrived_at", "sensor_id", "timestamp",
               "temperature", "status"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raw_readings")


# -- row-level views ---------------------------------------------------------

def normal_readings(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Raw rows (repeats kept) whose temperature is strictly below ``limit``."""
    return filter_normal(raw, limit).select(*RAW_COLUMNS)


def with_fahrenheit(raw: DataFrame) -> DataFrame:
    """Every raw row with its unrounded Fahrenheit value."""
    return raw.select("file_name", "record_no", "sensor_id", "temperature",
                      fahrenheit("temperature").alias("temperature_f"))


def anomaly_readings(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Each delivered record at or above ``limit`` once, with its parsed reading time."""
    return (distinct_records(filter_anomalies(raw, limit))
            .select("file_name", "record_no", "ds", "sensor_id",
                    parse_reading_time("timestamp").alias("reading_time"), "temperature"))


def reading_quarantine(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Every raw row that cannot be loaded (repeats kept) with the first reason."""
    return (with_quarantine_reason(raw, limit).where(F.col("reason").isNotNull())
            .select("file_name", "record_no", "ds", "sensor_id", "timestamp",
                    "temperature", "reason"))


def raw_duplicate_readings(raw: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return (raw.groupBy("file_name", "record_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("ds").alias("ds"),
                 F.first("sensor_id").alias("sensor_id"))
            .where(F.col("copies") > 1)
            .select("file_name", "record_no", "ds", "sensor_id", "copies"))


def raw_dedup(raw: DataFrame) -> DataFrame:
    """One row per delivered record, all columns as given."""
    return distinct_records(raw).select(*RAW_COLUMNS)


def late_readings(raw: DataFrame) -> DataFrame:
    """Records taken before the day after their run date, with how many days late."""
    timed = with_reading_time(distinct_records(raw)).where(F.col("reading_time").isNotNull())
    late_days = F.datediff(F.date_add("ds", 1), F.to_date("reading_time"))
    return (timed.select("file_name", "record_no", "ds", "sensor_id", "reading_time",
                         late_days.cast("int").alias("late_days"))
            .where(F.col("late_days") >= 1))


def timestamp_text(raw: DataFrame) -> DataFrame:
    """Reading-time text parsed strictly and formatted back to the second."""
    parsed = raw.select("file_name", "record_no", "timestamp",
                        parse_reading_time("timestamp").alias("reading_time"))
    return parsed.withColumn("reading_text", format_reading_time("reading_time"))


def warehouse_projection(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Normal readings with parseable times, shaped and narrowed for the warehouse."""
    return to_warehouse_rows(with_reading_time(filter_normal(raw, limit))
                             .where(F.col("reading_time").isNotNull()))


def float_narrowing_check(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Normal records whose value reaches ``limit`` once narrowed to FLOAT."""
    stored = F.col("temperature").cast("float")
    return (distinct_records(filter_normal(raw, limit))
            .where(stored >= F.lit(limit).cast("float"))
            .select("file_name", "record_no", "sensor_id", "temperature",
                    stored.alias("stored_c")))


def sensor_id_overflow(raw: DataFrame) -> DataFrame:
    """Sensor ids longer than the warehouse's 50-character column, with record counts."""
    long_ids = raw.where(F.length("sensor_id") > SENSOR_ID_MAX_CHARS)
    return (long_ids.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("sensor_id", F.length("sensor_id").cast("int").alias("length"), "records"))


# -- run dates -----------------------------------------------------------------

def run_date_stamp(raw: DataFrame) -> DataFrame:
    """Per landed file: run date from its name, dashed and compact, and its row count."""
    per_file = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    run_date = run_date_from_file_name("file_name")
    return per_file.select(
        "file_name", run_date.alias("run_date"),
        run_date_digits("file_name").alias("ds_nodash"),
        F.date_format(run_date, "yyyy-MM-dd").alias("ds_dashed"), "rows")


def run_date_lookback(raw: DataFrame, ds: str, days: int = 7) -> DataFrame:
    """Raw rows of the run date ``days`` before ``ds``; prunes to that date's rows."""
    target = F.date_sub(F.lit(ds).cast("date"), days)
    return raw.where(F.col("ds") == target).select(*RAW_COLUMNS)


def latest_run_date(raw: DataFrame) -> str:
    """The latest run date present (one aggregate, read on the driver)."""
    value = raw.agg(F.max("ds")).first()[0]
    if value is None:
        raise ValueError("raw readings are empty")
    return value.isoformat()


def _count_if(condition):
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def etl_run_summary(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Per run date: files, late files and what became of the records as delivered.

    Counted per (ds, file) first and then per ds, so distinct files come from a
    grouping rather than two distinct-count expansions of every row.
    """
    t = F.col("temperature")
    normal = ~is_missing(t) & (t < F.lit(float(limit)))
    reading_time = parse_reading_time("timestamp")
    unloadable = normal & (reading_time.isNull()
                           | F.coalesce(F.length("sensor_id") > SENSOR_ID_MAX_CHARS, F.lit(False)))
    per_file = raw.groupBy("ds", "file_name").agg(
        F.max(F.datediff(utc_date("arrived_at"), F.col("ds")) > 1).alias("late"),
        F.count(F.lit(1)).alias("rows_read"),
        _count_if(normal).alias("rows_normal"),
        _count_if(is_anomaly(t, limit)).alias("rows_anomaly"),
        _count_if(is_missing(t)).alias("rows_missing"),
        _count_if(unloadable).alias("rows_unloadable"))
    return per_file.groupBy("ds").agg(
        F.count(F.lit(1)).alias("files"),
        _count_if(F.col("late")).alias("late_files"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("rows_read", "rows_normal", "rows_anomaly", "rows_missing", "rows_unloadable")])


def late_files(raw: DataFrame) -> DataFrame:
    """Batch files that arrived more than one day (UTC dates) after their run date."""
    per_file = raw.groupBy("file_name", "ds").agg(F.min("arrived_at").alias("arrived_at"),
                                                  F.count(F.lit(1)).alias("rows"))
    days = F.datediff(utc_date("arrived_at"), F.col("ds"))
    return (per_file.withColumn("days_after_run_date", days.cast("int"))
            .where(F.col("days_after_run_date") > 1)
            .select("file_name", "ds", "arrived_at", "days_after_run_date", "rows"))


def sensor_status_mix(raw: DataFrame) -> DataFrame:
    """Per sensor: records by status exactly as delivered (the filter never consults it)."""
    return (distinct_records(raw.select("file_name", "record_no", "sensor_id", "status"))
            .groupBy("sensor_id", "status").agg(F.count(F.lit(1)).alias("records")))


# -- per-sensor aggregates --------------------------------------------------------

def _normal_timed_records(raw: DataFrame, limit: float) -> DataFrame:
    narrow = filter_normal(raw, limit).select(*RECORD_KEY, "sensor_id", "timestamp", "temperature")
    recs = with_reading_time(distinct_records(narrow))
    return recs.where(F.col("sensor_id").isNotNull() & F.col("reading_time").isNotNull())


def sensor_daily_stats(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Per sensor and reading day: count, min, max and mean Celsius, mean Fahrenheit."""
    recs = _normal_timed_records(raw, limit)
    return (recs.groupBy("sensor_id", F.to_date("reading_time").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("temperature").alias("min_c"),
                 F.max("temperature").alias("max_c"),
                 F.avg("temperature").alias("avg_c"),
                 F.avg(fahrenheit("temperature")).alias("avg_f")))


def sensor_hourly_stats(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Per sensor and clock hour of reading time: count, max and mean Celsius."""
    recs = _normal_timed_records(raw, limit)
    hour = hour_start("reading_time")
    return (recs.groupBy("sensor_id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("temperature").alias("max_c"),
                 F.avg("temperature").alias("avg_c")))


def sensor_anomaly_rate(raw: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Per sensor: readings with a present temperature, anomalies and their share."""
    present = raw.where(F.col("sensor_id").isNotNull() & ~is_missing(F.col("temperature")))
    recs = distinct_records(present.select(*RECORD_KEY, "sensor_id", "temperature"))
    anomaly = F.when(F.col("temperature") >= F.lit(float(limit)), 1).otherwise(0)
    return (recs.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(anomaly).cast("long").alias("anomalies"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("readings")))


def sensor_latest_reading(raw: DataFrame) -> DataFrame:
    """Per sensor, the record with the greatest (reading_time, file_name, record_no).

    The latest time of each sensor is found first, by a hash aggregate; ``max_by`` over a
    struct, which sorts its rows, then only sees the few records of those times.  Both are
    partial aggregates, so a sensor with a large share of the readings is no burden.  The
    times, one short row for each sensor, go to every task, so no reading is shuffled.
    """
    timed = with_reading_time(raw).where(F.col("sensor_id").isNotNull()
                                         & F.col("reading_time").isNotNull()
                                         & ~is_missing(F.col("temperature")))
    order = F.struct("reading_time", "file_name", "record_no")
    payload = F.struct("reading_time", "temperature", "file_name", "record_no", "ds")
    newest = timed.groupBy("sensor_id").agg(F.max("reading_time").alias("reading_time"))
    latest = (timed.join(F.broadcast(newest), ["sensor_id", "reading_time"])
              .groupBy("sensor_id").agg(F.max_by(payload, order).alias("r")))
    return latest.select("sensor_id", "r.reading_time", "r.temperature", "r.file_name",
                         "r.record_no", "r.ds")


def sensor_temperature_quantiles_approx(raw: DataFrame, limit: float = NORMAL_LIMIT_C,
                                        accuracy: int = 10000) -> DataFrame:
    """Per sensor: exact count and sketch-based median and 95th percentile.

    ``percentile_approx`` returns values that occur in the data; with accuracy
    10000 its rank error is at most n/10000, well inside 1% of n.
    """
    known = filter_normal(raw, limit).where(F.col("sensor_id").isNotNull())
    recs = distinct_records(known.select(*RECORD_KEY, "sensor_id", "temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (recs.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("sensor_id", "readings", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def distinct_sensors_per_day_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run date: exact row count and a HyperLogLog++ estimate of distinct sensors."""
    return raw.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct("sensor_id", rsd).alias("sensors"))


# -- (spark, tables_dir) entry points ---------------------------------------------

def filter_normal_from_tables(spark, tables_dir):
    return normal_readings(_raw(spark, tables_dir))


def fahrenheit_from_tables(spark, tables_dir):
    return with_fahrenheit(_raw(spark, tables_dir))


def anomaly_readings_from_tables(spark, tables_dir):
    return anomaly_readings(_raw(spark, tables_dir))


def reading_quarantine_from_tables(spark, tables_dir):
    return reading_quarantine(_raw(spark, tables_dir))


def raw_duplicate_readings_from_tables(spark, tables_dir):
    return raw_duplicate_readings(_raw(spark, tables_dir))


def raw_dedup_from_tables(spark, tables_dir):
    return raw_dedup(_raw(spark, tables_dir))


def late_readings_from_tables(spark, tables_dir):
    return late_readings(_raw(spark, tables_dir))


def timestamp_text_from_tables(spark, tables_dir):
    return timestamp_text(_raw(spark, tables_dir))


def warehouse_projection_from_tables(spark, tables_dir):
    return warehouse_projection(_raw(spark, tables_dir))


def float_narrowing_check_from_tables(spark, tables_dir):
    return float_narrowing_check(_raw(spark, tables_dir))


def sensor_id_overflow_from_tables(spark, tables_dir):
    return sensor_id_overflow(_raw(spark, tables_dir))


def run_date_stamp_from_tables(spark, tables_dir):
    return run_date_stamp(_raw(spark, tables_dir))


def run_date_lookback_from_tables(spark, tables_dir, ds=None, days=7):
    """Lookback from ``ds``, by default from the latest run date in the table."""
    raw = _raw(spark, tables_dir)
    return run_date_lookback(raw, ds or latest_run_date(raw), days)


def etl_run_summary_from_tables(spark, tables_dir):
    return etl_run_summary(_raw(spark, tables_dir))


def sensor_daily_stats_from_tables(spark, tables_dir):
    return sensor_daily_stats(_raw(spark, tables_dir))


def sensor_hourly_stats_from_tables(spark, tables_dir):
    return sensor_hourly_stats(_raw(spark, tables_dir))


def sensor_anomaly_rate_from_tables(spark, tables_dir):
    return sensor_anomaly_rate(_raw(spark, tables_dir))


def sensor_latest_reading_from_tables(spark, tables_dir):
    return sensor_latest_reading(_raw(spark, tables_dir))


def sensor_temperature_quantiles_approx_from_tables(spark, tables_dir):
    return sensor_temperature_quantiles_approx(_raw(spark, tables_dir))


def distinct_sensors_per_day_approx_from_tables(spark, tables_dir):
    return distinct_sensors_per_day_approx(_raw(spark, tables_dir))


def late_files_from_tables(spark, tables_dir):
    return late_files(_raw(spark, tables_dir))


def sensor_status_mix_from_tables(spark, tables_dir):
    return sensor_status_mix(_raw(spark, tables_dir))
