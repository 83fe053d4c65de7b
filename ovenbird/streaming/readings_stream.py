"""Streaming views of raw readings: normal rows, anomaly alerts, hourly windows.

Outputs go to a Parquet file sink whose checkpoint and metadata log make the
output exactly-once across restarts: a reader of the output folder sees each
committed micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ovenbird.functions.temperature import fahrenheit
from ovenbird.functions.timetext import (format_reading_time, instant_to_wall_clock,
                                         parse_reading_time, wall_clock_instant)
from ovenbird.operators.readings import (RECORD_KEY, distinct_records, filter_anomalies,
                                         filter_normal, with_reading_time)
from ovenbird.session import work_folder
from ovenbird.sources.tables import path_exists
from ovenbird.streaming.sources import raw_reading_stream, table_files


def normal_rows(stream: DataFrame) -> DataFrame:
    """Each normal raw record (repeats kept) with Fahrenheit; status is not consulted."""
    return filter_normal(stream).select(
        "file_name", "record_no", "ds", "sensor_id",
        parse_reading_time("timestamp").alias("reading_time"),
        F.col("temperature").alias("temperature_c"),
        fahrenheit("temperature").alias("temperature_f"))


def anomaly_alerts(readings: DataFrame) -> DataFrame:
    """One alert per anomalous record, even when the record is delivered twice (copies are equal)."""
    return distinct_records(filter_anomalies(readings).select(
        "file_name", "record_no", "ds", "arrived_at", "sensor_id",
        parse_reading_time("timestamp").alias("reading_time"), "temperature"))


def start_alerts(stream: DataFrame, output: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Write the alerts of raw readings to ``output``, each record's once.

    Alerts are stored by run date.  Every micro-batch leaves out what earlier ones have
    written for its run dates, the only ones it reads, and replaces its own folder when it
    is run again.  So alerts depend neither on the order
    in which files arrive nor on restarts, and no state is kept in memory.
    """
    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        spark, alerts = batch.sparkSession, anomaly_alerts(batch)
        if path_exists(spark, output):
            dates = [r.ds for r in filter_anomalies(batch).select("ds").distinct().collect()]
            written = read_alerts(spark, output, alerts.schema).where(
                (F.col("epoch") != epoch_id) & F.col("ds").isin(dates))
            alerts = alerts.join(written, ["ds", *RECORD_KEY], "left_anti").select(alerts.columns)
        # One file for a date with few alerts, several for one with many.
        (alerts.hint("rebalance", F.col("ds")).write.mode("overwrite").partitionBy("ds")
         .parquet(f"{output}/epoch={epoch_id}"))

    writer = stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All alerts written so far, with the ``epoch`` that wrote them."""
    fields = StructType([*schema.fields, StructField("epoch", LongType())])
    return spark.read.schema(fields).parquet(output).select(fields.names)


def timed_readings(readings: DataFrame) -> DataFrame:
    """Normal readings that name their sensor and whose time parses, with ``reading_time``."""
    return (with_reading_time(filter_normal(readings))
            .where(F.col("reading_time").isNotNull() & F.col("sensor_id").isNotNull())
            .select(*RECORD_KEY, "sensor_id", "timestamp", "reading_time", "temperature"))


def hourly_windows(readings: DataFrame, lateness: str = "2 hours",
                   slide: str | None = None) -> DataFrame:
    """Per sensor and hour of reading time: normal readings and their maximum.

    A record delivered twice counts once.
    Without ``slide`` the windows are clock hours; with it (for example
    ``"15 minutes"``) they are rolling one-hour windows starting every ``slide``.

    On a stream, readings later than ``lateness`` behind the latest reading time seen are
    cut off by the watermark; a window is emitted once the watermark passes its end, so
    windows that end within ``lateness`` of the latest reading time stay open until
    later readings arrive.  Until then every record is held as state, which suits streams
    that are never far behind; :func:`start_hourly_windows` also catches up with long ones.
    On a table the result has every window.
    """
    timed = timed_readings(readings).select(
        *RECORD_KEY, wall_clock_instant("reading_time").alias("event_time"), "sensor_id",
        "temperature")
    if readings.isStreaming:
        once = (timed.withWatermark("event_time", lateness)
                .dropDuplicates([*RECORD_KEY, "event_time"]))
    else:
        # A sensor's readings of an hour together, so that most of a window is counted there.
        hour = F.floor(F.unix_seconds("event_time") / F.lit(3600))
        once = distinct_records(timed.withColumn("clock_hour", hour),
                                by=["sensor_id", "clock_hour"])
    window = F.window("event_time", "1 hour", slide) if slide else F.window("event_time", "1 hour")
    windowed = (once.groupBy(window.alias("window"), "sensor_id")
                .agg(F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_c")))
    return windowed.select(
        "sensor_id",
        instant_to_wall_clock("window.start").alias("hour_start"),
        instant_to_wall_clock("window.end").alias("hour_end"),
        "readings", "max_c")


def _closed_until(readings: DataFrame, lateness: str) -> str | None:
    """The time ``lateness`` before the latest reading, as text; None without readings."""
    until = F.max("reading_time") - F.expr(f"INTERVAL '{lateness}'")
    return timed_readings(readings).agg(format_reading_time(until).alias("until")).first().until


def start_hourly_windows(stream: DataFrame, output: str, checkpoint: str,
                         lateness: str = "2 hours", slide: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Write the :func:`hourly_windows` of raw readings to ``output``, each once it is closed.

    Windows close ``lateness`` behind the latest reading time seen, and later readings are
    cut off there.  Each micro-batch counts its readings as a table, together with the
    earlier ones that open windows still need.  Those are kept beside the checkpoint's
    progress, so what is held between micro-batches is a few hours of readings, however many
    a micro-batch brings.  A micro-batch that is run again replaces its own folders.
    """
    kept = f"{checkpoint}/open-readings"
    end, columns = F.col("hour_end"), [*RECORD_KEY, "sensor_id", "timestamp", "temperature"]

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # Reading times are compared as text, which has their order and needs no parsing.
        readings, closed = batch.select(columns), None
        if epoch_id:
            waiting = (batch.sparkSession.read.schema(readings.schema)
                       .parquet(f"{kept}/epoch={epoch_id - 1}"))
            closed = _closed_until(waiting, lateness)
            if closed:
                readings = readings.where(F.col("timestamp") > closed)
            readings = readings.unionByName(waiting)
        until = _closed_until(readings, lateness)
        windows = hourly_windows(readings, slide=slide).where(
            end <= F.lit(until).cast("timestamp_ntz"))
        if closed:
            windows = windows.where(end > F.lit(closed).cast("timestamp_ntz"))
        windows.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")
        if until:
            hour_before = F.lit(until).cast("timestamp_ntz") - F.expr("INTERVAL '1 hour'")
            readings = readings.where(F.col("timestamp") > format_reading_time(hour_before))
        (timed_readings(readings).select(columns).write.mode("overwrite")
         .parquet(f"{kept}/epoch={epoch_id}"))

    writer = stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def start_file_sink(df: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Write a stream to Parquet at ``output`` with its progress in ``checkpoint``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start(output)


def run_until_caught_up(spark: SparkSession, df: DataFrame, output: str,
                        checkpoint: str) -> DataFrame:
    """Process everything available now, then return the sink's committed rows."""
    start_file_sink(df, output, checkpoint).awaitTermination()
    return spark.read.schema(df.schema).parquet(output)


# -- (spark, tables_dir) entry points: the raw_readings table file is the stream's source

def _raw_stream(spark, tables_dir):
    return raw_reading_stream(spark, table_files(tables_dir, "raw_readings"))


def sensor_stream_normal_from_tables(spark, tables_dir):
    return run_until_caught_up(spark, normal_rows(_raw_stream(spark, tables_dir)),
                               work_folder(spark, "normal-stream"),
                               work_folder(spark, "normal-stream-checkpoint"))


def anomaly_alert_stream_from_tables(spark, tables_dir):
    stream, output = _raw_stream(spark, tables_dir), work_folder(spark, "alerts")
    start_alerts(stream, output, work_folder(spark, "alerts-checkpoint")).awaitTermination()
    return read_alerts(spark, output, anomaly_alerts(stream).schema).drop("epoch")


def sensor_hourly_window_stream_from_tables(spark, tables_dir):
    stream, output = _raw_stream(spark, tables_dir), work_folder(spark, "hourly")
    start_hourly_windows(stream, output, work_folder(spark, "hourly-checkpoint"),
                         slide="15 minutes").awaitTermination()
    return spark.read.schema(hourly_windows(stream).schema).parquet(output).drop("epoch")
