"""Landed sensor JSON and staged CSV files.

Layout
------
Landed readings live under ``<root>/ds=<run date>/`` as gzipped JSON Lines.  Each record
keeps the batch file it came from and its position there (``file_name``,
``record_no``), so a reader can still tell records and batches apart, while a run
date is a single folder that can be replaced on its own with dynamic partition
overwrite.

Staged readings live under ``<root>/ds=<run date>/`` as CSV with the header
``sensor_id,timestamp,temperature,status,temperature_f``; reading times are
written as ``yyyy-MM-dd HH:mm:ss`` and doubles in shortest round-trip form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenbird.functions.timetext import READING_TIME_FORMAT, parse_reading_time
from ovenbird.schemas import LANDED_RECORD, STAGED_COLUMNS, STAGED_READING

CORRUPT_COLUMN = "_corrupt_record"

# Every record repeats its field names and its file's name, which take a tenth of the space
# once compressed.  A gzipped file is read by one task, so its size is bounded on writing.
LANDED_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}

LANDED_FIELDS = T.StructType(
    LANDED_RECORD.fields + [T.StructField("file_name", T.StringType(), True),
                            T.StructField("record_no", T.IntegerType(), True)])
LANDED_WITH_PARTITIONS = T.StructType(
    LANDED_FIELDS.fields + [T.StructField("ds", T.DateType(), True)])


def date_folder(root: str, ds: str) -> str:
    return f"{root.rstrip('/')}/ds={ds}"


def write_landed(readings: DataFrame, root: str, replace: bool = True) -> None:
    """Land raw readings as JSON Lines per run date, replacing only the dates present.

    Without ``replace`` the files are added to those dates instead.

    ``readings`` needs ``ds``, ``file_name``, ``record_no`` and the four record
    fields.  Rows are dealt out by ranges of run date and file, so there are about
    as many files as tasks and run dates together.
    """
    (readings.select(*[f.name for f in LANDED_FIELDS.fields], "ds")
     .repartitionByRange("ds", "file_name", "record_no")
     .write.mode("overwrite" if replace else "append")
     .option("partitionOverwriteMode", "dynamic")
     .options(**LANDED_JSON_OPTIONS)
     .partitionBy("ds")
     .json(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed records with an explicit schema, reading time kept as text.

    Files may hold JSON Lines or one-line JSON arrays of records.  Records that do
    not carry their batch file name take the name of the file they were read from.
    A record that is not a JSON object fails the scan with an error naming the
    file it was read from; nothing is guessed.
    """
    schema = T.StructType(LANDED_FIELDS.fields + [T.StructField(CORRUPT_COLUMN, T.StringType()),
                                                  T.StructField("ds", T.DateType())])
    raw = (spark.read.schema(schema)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
           .option("basePath", root)
           .json(root))
    # A filter, so that the check is made whichever columns are read. Spark can't read the
    # column of malformed records by itself, hence the mention of another one.
    failure = F.raise_error(F.concat(F.lit("malformed landed record (not a JSON object) in "),
                                     F.col("_metadata.file_path"), F.coalesce("sensor_id", F.lit(""))))
    sound = F.when(F.col(CORRUPT_COLUMN).isNotNull(), failure.cast("boolean")).otherwise(F.lit(True))
    file_name = F.coalesce(F.col("file_name"), F.col("_metadata.file_name"))
    return raw.where(sound).select("sensor_id", "timestamp", "temperature", "status",
                      "ds", file_name.alias("file_name"), "record_no")


def scan_landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed landed records plus a quarantine of records whose time does not parse.

    Returns ``(records, bad_time)``; ``records`` has sensor_id, timestamp
    (TIMESTAMP_NTZ, NULL when unparseable), temperature, status and file_name.
    """
    landed = read_landed(spark, root)
    parsed = landed.withColumn("reading_time", parse_reading_time("timestamp"))
    records = parsed.select("sensor_id", F.col("reading_time").alias("timestamp"),
                            "temperature", "status", "file_name")
    bad_time = parsed.where(F.col("reading_time").isNull()).select(
        "file_name", "ds", "sensor_id", "timestamp", "temperature", "status",
        F.lit("bad_time").alias("reason"))
    return records, bad_time


STAGED_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": READING_TIME_FORMAT,
    # Text is written unchanged: the writer would otherwise trim spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quote inside a quoted field is doubled, and a backslash is an ordinary character.
    "escape": '"',
    # Fields may hold line breaks, so a file is read by one task; its size is bounded on writing.
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
}


# Missing text is written as an empty field and empty text as a quoted one.  The reader would
# take both for NULL; given another word for NULL, it does so for unquoted fields alone.
STAGED_READ_OPTIONS = STAGED_CSV_OPTIONS | {"nullValue": "\x00"}


def write_staged(readings: DataFrame, root: str, ds: str,
                 options: dict[str, str] | None = None) -> str:
    """Stage one run date's readings as CSV with a header, replacing that date's folder.

    A date with no rows still gets a header-only file.  Returns the folder written.
    """
    folder = date_folder(root, ds)
    (readings.select(*STAGED_COLUMNS)
     .write.mode("overwrite")
     .options(**(options or STAGED_CSV_OPTIONS))
     .csv(folder))
    return folder


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged CSV rows with the staged schema plus ``ds`` from the date folder."""
    schema = T.StructType(STAGED_READING.fields + [T.StructField("ds", T.DateType())])
    return (spark.read.schema(schema)
            .options(**STAGED_READ_OPTIONS)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("basePath", root)
            .csv(root))
