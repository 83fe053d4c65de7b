"""Steps over raw sensor readings.

Raw records are identified by (file_name, record_no).  A record delivered twice
arrives as two equal rows; jobs that follow the plain-append behaviour keep both,
reports that count readings keep one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.temperature import (NORMAL_LIMIT_C, fahrenheit, is_anomaly,
                                            is_missing, is_normal, to_float)
from ovenbird.functions.timetext import parse_reading_time
from ovenbird.operators.sizing import tasks_for
from ovenbird.schemas import SENSOR_ID_MAX_CHARS

RECORD_KEY = ["file_name", "record_no"]

# Quarantine reasons, in the order they are tested.
REASON_MISSING = "missing_temperature"
REASON_ANOMALY = "anomaly"
REASON_BAD_TIME = "bad_time"
REASON_LONG_ID = "long_sensor_id"


def filter_normal(df: DataFrame, limit: float = NORMAL_LIMIT_C,
                  column: str = "temperature") -> DataFrame:
    """Keep rows whose temperature is present and strictly below ``limit``.

    NULL and NaN are dropped, 100.0 is dropped, 99.999999 and -40.0 are kept;
    ``status`` is not consulted.  The comparison is pushed into the Parquet scan.
    """
    t = F.col(column)
    return df.where(t.isNotNull() & ~F.isnan(t) & (t < F.lit(float(limit))))


def filter_anomalies(df: DataFrame, limit: float = NORMAL_LIMIT_C,
                     column: str = "temperature") -> DataFrame:
    """Keep rows whose temperature is present and at least ``limit``."""
    t = F.col(column)
    return df.where(t.isNotNull() & ~F.isnan(t) & (t >= F.lit(float(limit))))


def distinct_records(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (file_name, record_no); ``df`` must carry both key columns.

    Copies of a record are equal in every column, so de-duplicating whole rows
    keeps exactly one row per record.  That is a hash aggregate on the row instead of
    the sort-based ``first()`` aggregates that ``dropDuplicates`` on the key needs for
    text columns; the groups are at most a few copies each, so no group can overload a task.

    Rows are dealt out by the key first, as hardly any are copies and a task that reads a
    file would hold all of its rows to find them.  With ``by`` they are dealt out by those
    columns, so that a step that needs them together needs no further shuffle.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    if df.isStreaming:
        return df.distinct()
    return df.repartition(tasks_for(df), *(by or RECORD_KEY)).distinct()


def with_reading_time(df: DataFrame, name: str = "reading_time") -> DataFrame:
    """Add the strictly parsed reading time (NULL when the text does not parse)."""
    return df.withColumn(name, parse_reading_time("timestamp"))


def quarantine_reason(temperature: Column, reading_time: Column, sensor_id: Column,
                      limit: float = NORMAL_LIMIT_C) -> Column:
    """The first reason a raw record cannot be loaded, or NULL when it is loadable."""
    return (F.when(is_missing(temperature), F.lit(REASON_MISSING))
            .when(is_anomaly(temperature, limit), F.lit(REASON_ANOMALY))
            .when(reading_time.isNull(), F.lit(REASON_BAD_TIME))
            .when(F.length(sensor_id) > SENSOR_ID_MAX_CHARS, F.lit(REASON_LONG_ID)))


def with_quarantine_reason(df: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Add ``reading_time`` and ``reason`` (NULL for loadable records)."""
    timed = with_reading_time(df)
    return timed.withColumn("reason", quarantine_reason(
        F.col("temperature"), F.col("reading_time"), F.col("sensor_id"), limit))


def loadable(df: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Normal readings whose time parses and whose sensor id fits the warehouse column."""
    timed = with_reading_time(filter_normal(df, limit))
    return timed.where(F.col("reading_time").isNotNull()
                       & F.coalesce(F.length("sensor_id") <= SENSOR_ID_MAX_CHARS, F.lit(True)))


def unloadable_normal(df: DataFrame, limit: float = NORMAL_LIMIT_C) -> DataFrame:
    """Normal readings that cannot be loaded, with their reason (bad time or long id)."""
    return (with_quarantine_reason(filter_normal(df, limit), limit)
            .where(F.col("reason").isNotNull()))


def to_warehouse_rows(df: DataFrame) -> DataFrame:
    """Shape normal, parsed readings as warehouse rows (no id or load time yet).

    Status is dropped, temperature becomes temperature_c, and both temperatures
    are narrowed to FLOAT only after the normal filter, so 99.999999 stays even
    though it narrows to 100.0.
    """
    return df.select(
        "sensor_id",
        F.col("reading_time").alias("timestamp"),
        to_float("temperature").alias("temperature_c"),
        to_float(fahrenheit("temperature")).alias("temperature_f"),
    )


__all__ = [
    "RECORD_KEY", "REASON_ANOMALY", "REASON_BAD_TIME", "REASON_LONG_ID", "REASON_MISSING",
    "distinct_records", "filter_anomalies", "filter_normal", "loadable",
    "quarantine_reason", "to_warehouse_rows", "unloadable_normal", "with_quarantine_reason",
    "with_reading_time", "is_normal",
]
