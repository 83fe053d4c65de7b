"""Checks and repairs of the warehouse reading table.

Repeated loads leave readings that are equal in sensor_id, timestamp,
temperature_c and temperature_f (NULL equal to NULL) under different ids.  Groups
are formed with ``groupBy``, which treats NULLs as equal, and reduced with partial
aggregates (``min_by``), so one very large group never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.session import work_folder
from ovenbird.sources.tables import load_table, replace_table, table_path

READING_VALUES = ["sensor_id", "timestamp", "temperature_c", "temperature_f"]
WAREHOUSE_COLUMNS = ["id", *READING_VALUES, "created_at"]


def duplicate_loads(warehouse: DataFrame) -> DataFrame:
    """Readings held two or more times, with id and load-time ranges."""
    return (warehouse.groupBy(*READING_VALUES)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.min("created_at").alias("first_loaded"),
                 F.max("created_at").alias("last_loaded"))
            .where(F.col("copies") > 1))


def first_loaded_copies(warehouse: DataFrame) -> DataFrame:
    """The warehouse with only the smallest-id row of each group of equal readings."""
    row = F.struct(*WAREHOUSE_COLUMNS)
    kept = warehouse.groupBy(*READING_VALUES).agg(F.min_by(row, F.col("id")).alias("r"))
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in WAREHOUSE_COLUMNS])


def dedup_warehouse(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the table at ``source`` without repeated loads, into ``target`` (default: in place).

    The new table is written to a new location and swapped in only after it has
    been written completely.
    """
    target = target or source
    replace_table(first_loaded_copies(spark.read.parquet(source)), target)
    return spark.read.parquet(target)


def load_audit(warehouse: DataFrame) -> DataFrame:
    """Per load (one created_at): rows, id and reading-time ranges, sensors, repeated rows.

    A row is repeated when an equal reading was loaded earlier, that is, when its
    created_at is later than the earliest created_at of its group.
    """
    first = (warehouse.groupBy(*READING_VALUES)
             .agg(F.min("created_at").alias("_first_loaded")))
    cond = [warehouse[c].eqNullSafe(first[c]) for c in READING_VALUES]
    tagged = warehouse.join(first, cond, "left").select(
        warehouse["*"], (warehouse["created_at"] > F.col("_first_loaded")).alias("_repeated"))
    return tagged.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.sum(F.when(F.col("_repeated"), 1).otherwise(0)).cast("long").alias("repeated_rows"))


def warehouse_duplicate_loads_from_tables(spark, tables_dir):
    return duplicate_loads(load_table(spark, tables_dir, "sensor_readings"))


def warehouse_load_audit_from_tables(spark, tables_dir):
    return load_audit(load_table(spark, tables_dir, "sensor_readings"))


def warehouse_dedup_from_tables(spark, tables_dir):
    """De-duplicate the warehouse into a new table under the session's checkpoint folder."""
    return dedup_warehouse(spark, table_path(tables_dir, "sensor_readings"),
                           work_folder(spark, "warehouse"))
