"""Streaming sources: new files appearing in a folder, read with explicit schemas.

Files are picked up in modification-time order, each file whole in one
micro-batch, and the checkpoint records which files are done, so a restart reads
every file once.  Files must not change after they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenbird.schemas import RAW_READINGS, STAGED_READING
from ovenbird.sources.files import LANDED_WITH_PARTITIONS, STAGED_READ_OPTIONS

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def _reader(spark: SparkSession, pattern: str | None, max_files: int | None,
            max_bytes: int | None = None):
    reader = spark.readStream
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    return _reader(spark, pattern, max_files).schema(schema).parquet(folder)


def table_files(tables_dir: str, table: str) -> str:
    """A pattern for one table's path that a stream can open, be it a single file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def raw_reading_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Raw readings arriving as Parquet files."""
    return parquet_stream(spark, folder, RAW_READINGS, pattern, max_files)


def request_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Scoring requests arriving as Parquet files, each request batch whole in one file."""
    return parquet_stream(spark, folder, REQUESTS, pattern, max_files)


def landed_stream(spark: SparkSession, landing_root: str, max_files: int | None = None) -> DataFrame:
    """Landed JSON readings (``ds=/file_name=/`` folders) as they arrive."""
    return (_reader(spark, None, max_files).schema(LANDED_WITH_PARTITIONS)
            .option("mode", "FAILFAST").json(landing_root))


def staged_csv_stream(spark: SparkSession, staged_root: str,
                      max_files: int | None = None) -> DataFrame:
    """Staged CSV rows (with ``ds`` from the folder) as staged files arrive."""
    schema = T.StructType(STAGED_READING.fields + [T.StructField("ds", T.DateType())])
    return (_reader(spark, None, max_files).schema(schema).options(**STAGED_READ_OPTIONS)
            .option("mode", "FAILFAST").csv(staged_root))


def staged_text_stream(spark: SparkSession, root: str, max_files: int | None = None,
                       max_bytes: int = 1 << 30) -> DataFrame:
    """Lines of staged CSV files kept as ``ds=/file_name=/`` text, as the files appear.

    A micro-batch takes the files that are there, up to about ``max_bytes`` of them, or
    ``max_files`` if that is given; the rest follow in the next ones.

    Each line carries its file's path and the start of the split it was read
    from, so exact line numbers can be restored per micro-batch
    (:func:`ovenbird.operators.staged.number_lines`).
    """
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("ds", T.DateType()),
                           T.StructField("file_name", T.StringType())])
    lines = (_reader(spark, None, max_files, max_bytes).schema(schema).option("lineSep", "\n")
             .text(root))
    return lines.select("file_name", "ds", F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))
