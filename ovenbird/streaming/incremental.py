"""Incremental sensor ETL: stage new landed files, then load new staged files.

Two streaming queries chained through the staging folder:

- :func:`stage_new` reads landed JSON files as they arrive, keeps normal
  readings with a parseable time, adds Fahrenheit and writes CSV by run date
  through the file sink (exactly-once; its metadata log lists committed files).
- :func:`load_new` reads new staged files and appends them to the warehouse with
  fresh ids through :func:`ovenbird.streaming.exactly_once.append_epoch`.

Each query keeps its own checkpoint, so either can stop and resume; a run with
no new files writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenbird.operators.staged import number_lines, parse_staged_lines
from ovenbird.plans.sensor_jobs import split_long_ids, staged_rows, warehouse_batch
from ovenbird.schemas import SENSOR_READINGS, STAGED_COLUMNS
from ovenbird.sources.files import STAGED_CSV_OPTIONS
from ovenbird.sources.tables import ensure_table
from ovenbird.streaming.exactly_once import append_epoch
from ovenbird.streaming.sources import landed_stream, staged_csv_stream, staged_text_stream


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")


def stage_new(spark: SparkSession, landing_root: str, staged_root: str, checkpoint: str,
              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start staging newly landed files into ``staged_root`` (CSV by ``ds``)."""
    staged, _ = staged_rows(landed_stream(spark, landing_root, max_files))
    writer = (staged.select(*STAGED_COLUMNS, "ds").writeStream.format("csv")
              .options(**STAGED_CSV_OPTIONS).partitionBy("ds")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start(staged_root)


def load_new(spark: SparkSession, staged_root: str, warehouse: str, checkpoint: str,
             loaded_at: datetime, available_now: bool = True,
             max_files: int | None = None, after_id: int = 0) -> StreamingQuery:
    """Start loading newly staged CSV files into ``warehouse``, each exactly once.

    Readings whose sensor id doesn't fit the warehouse column go to ``<checkpoint>/quarantine``.
    """
    ensure_table(spark, warehouse, SENSOR_READINGS)

    def load_epoch(batch: DataFrame, epoch_id: int) -> None:
        fitting, too_long = split_long_ids(batch)
        too_long.write.mode("overwrite").parquet(f"{checkpoint}/quarantine/epoch={epoch_id}")
        append_epoch(fitting, epoch_id, warehouse, f"{checkpoint}/appends",
                     lambda rows, start: warehouse_batch(rows, start, loaded_at), after_id)

    writer = (staged_csv_stream(spark, staged_root, max_files).writeStream
              .foreachBatch(load_epoch).option("checkpointLocation", f"{checkpoint}/stream"))
    return _trigger(writer, available_now).start()


def load_staged_text(spark: SparkSession, root: str, warehouse: str, checkpoint: str,
                     quarantine: str, loaded_at: datetime, available_now: bool = True,
                     max_files: int | None = None, after_id: int = 0) -> StreamingQuery:
    """Start loading staged CSV files kept as text (``ds=/file_name=/``) as they appear.

    Lines are validated as in the batch loader; invalid lines go to
    ``quarantine`` per epoch; valid ones are appended exactly once.  Files that have
    gathered are loaded together, so catching up takes few micro-batches however many
    files there are.
    """
    ensure_table(spark, warehouse, SENSOR_READINGS)

    def as_lines(batch: DataFrame) -> DataFrame:
        return number_lines(batch).select("path", "file_name", "line_no", "ds", "line")

    def load_epoch(batch: DataFrame, epoch_id: int) -> None:
        rows, bad = parse_staged_lines(as_lines(batch), file_key="path")
        bad.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")

        append_epoch(rows, epoch_id, warehouse, f"{checkpoint}/appends",
                     lambda valid, start: warehouse_batch(valid, start, loaded_at), after_id)

    writer = (staged_text_stream(spark, root, max_files).writeStream
              .foreachBatch(load_epoch).option("checkpointLocation", f"{checkpoint}/stream"))
    return _trigger(writer, available_now).start()
