"""Staged CSV files held as text lines: parsing, quarantine and per-file audit.

Input rows are (file_name, line_no, ds, line), one per physical line, line 1
being the header.  Spark's CSV reader cannot state "exactly five fields" or
"strict reading time", so lines are parsed with column expressions instead
(see :mod:`ovenbird.functions.csvtext`); every step is a projection except the
per-file header check, a small aggregate joined back on file_name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbird.functions.csvtext import (field_count, split_fields, strip_carriage_return,
                                        typed_fields)
from ovenbird.schemas import STAGED_COLUMNS, STAGED_HEADER
from ovenbird.session import ensure_checkpoint_dir

LINE_KEY = ["file_name", "line_no"]


def number_lines(text: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for lines read by splittable text scans.

    ``text`` has one row per line with ``path`` (the file) and ``block`` (the start
    offset of the file split that produced the line), in scan order.  A split is
    read by one task in file order, so a line's number is the number of lines in
    earlier splits of its file plus its position within its split.  Positions come
    from ``monotonically_increasing_id`` over the checkpointed scan; the per-split
    counts form a table with one row per split.  A very large file is therefore
    numbered by many tasks, never gathered into one.
    """
    ensure_checkpoint_dir(text.sparkSession)
    tagged = (text.withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    splits = tagged.groupBy("path", "block", "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", "_part", "_first",
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["path", "block", "_part"])
    line_no = F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1)
    return numbered.withColumn("line_no", line_no.cast("int")).drop(
        "_part", "_mono", "_first", "_offset")


def scanned_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the text files under ``root`` with path and split start, lines split on LF only."""
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").alias("line")))


def read_staged_text(spark: SparkSession, root: str) -> DataFrame:
    """Staged CSV files under ``root`` as (file_name, line_no, ds, line) rows.

    Files are read in splits like any text input; line numbers are restored by
    :func:`number_lines`.  The run date comes from the ``ds=<date>`` folder.
    """
    numbered = number_lines(scanned_lines(spark, root))
    ds = F.try_to_date(F.regexp_extract("path", r"/ds=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    return numbered.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                           "line_no", ds.alias("ds"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'blank', 'valid', 'rejected') and the typed fields."""
    clean = strip_carriage_return(F.col("line"))
    staged = lines.withColumn("_clean", clean).withColumn("_fields", split_fields(F.col("_clean")))
    typed = typed_fields(F.col("_fields"))
    valid = ((field_count(F.col("_clean")) == len(STAGED_COLUMNS))
             & typed["timestamp"].isNotNull()
             & typed["temperature"].isNotNull()
             & typed["temperature_f"].isNotNull())
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("_clean") == "", F.lit("blank"))
            .when(valid, F.lit("valid"))
            .otherwise(F.lit("rejected")))
    return staged.select(
        *lines.columns, F.col("_clean").alias("clean_line"), kind.alias("kind"),
        *[typed[c].alias(c) for c in STAGED_COLUMNS])


def _file_headers(classified: DataFrame, file_key: str) -> DataFrame:
    return (classified.where(F.col("kind") == "header")
            .select(file_key, (F.col("clean_line") == STAGED_HEADER).alias("header_ok")))


def parse_staged_lines(lines: DataFrame, file_key: str = "file_name") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from staged lines, whose files ``file_key`` tells apart.

    ``rows``: file_name, line_no, ds and the five typed staged columns, one per
    valid data line of a file whose header is the staged header.  ``quarantine``:
    file_name, line_no, ds, line and reason ('bad_header' for every line of a file
    with a wrong header, 'malformed' for other invalid data lines).  Blank lines
    are skipped.
    """
    classified = classify_lines(lines)
    headed = classified.join(_file_headers(classified, file_key), file_key, "left")
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    rows = (headed.where((F.col("kind") == "valid") & header_ok)
            .select("file_name", "line_no", "ds", *STAGED_COLUMNS))
    reason = (F.when(~header_ok, F.lit("bad_header"))
              .when(F.col("kind") == "rejected", F.lit("malformed")))
    quarantine = (headed.withColumn("reason", reason)
                  .where(F.col("reason").isNotNull() & (F.col("kind") != "blank"))
                  .select("file_name", "line_no", "ds", "line", "reason"))
    return rows, quarantine


def audit_staged_files(lines: DataFrame) -> DataFrame:
    """Per staged file: lines, blank, valid and rejected data lines, header-only flag."""
    classified = classify_lines(lines)

    def count_of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("long")

    per_file = classified.groupBy("file_name").agg(
        F.first("ds").alias("ds"), F.count(F.lit(1)).alias("lines"),
        count_of("blank").alias("blank"), count_of("valid").alias("valid"),
        count_of("rejected").alias("rejected"))
    return per_file.withColumn("header_only", (F.col("valid") + F.col("rejected")) == 0)
