"""Dense surrogate ids in a global sort order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task.  Instead each partition is ordered (globally by range partitioning when
the exact order matters, locally otherwise), each row's position within its
partition comes from ``monotonically_increasing_id`` and each partition's
starting offset from a running total of partition sizes.  That offsets table has
one row per partition, so broadcasting it is bounded by the partition count, not by the data.

The ordered, tagged rows are checkpointed (reliably, under the session's
checkpoint folder) before the sizes are counted, so the counts and the ids are
taken from the same materialised rows even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.session import ensure_checkpoint_dir

def with_identity(df: DataFrame, order_by: list[str] | None = None, start: int = 0,
                  id_column: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_column`` = start + k for the k-th row (1-based) of a chosen order.

    With ``order_by`` ids follow that exact order (rows tying on it get consecutive
    ids in either order); the rows are range-partitioned on it first.  Without it ids
    are dense in the rows' current order, without a shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df
    if order_by:
        ordered = (df.repartitionByRange(partitions, *order_by) if partitions
                   else df.repartitionByRange(*order_by)).sortWithinPartitions(*order_by)
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                      F.min("_mono").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.col("_first")
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_column, (F.lit(int(start)).cast("long") + F.col("_offset") + position
                                    + F.lit(1)).cast("long"))
            .drop("_part", "_mono", "_offset", "_first"))


def next_id_after(table: DataFrame, id_column: str = "id") -> int:
    """The largest id of ``table`` (0 when it is empty); one aggregate, read on the driver."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
