"""Exactly-once appends from ``foreachBatch``.

A micro-batch may run again after a failure.  Each epoch is therefore written
first to its own staging folder (once: an existing, complete staging folder is
reused, ids included), its data files are then moved into the table one by one
(a file already moved is skipped), and finally a marker records the epoch as
done.  Replaying an epoch at any point
converges to the same table with each row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ovenbird.operators.identity import next_id_after
from ovenbird.sources.tables import _fs_path, list_names, path_exists


def _done_dir(state: str) -> str:
    return f"{state}/done"


def append_epoch(batch: DataFrame, epoch_id: int, table: str, state: str,
                 make_rows: Callable[[DataFrame, int], DataFrame], after_id: int = 0) -> None:
    """Append ``make_rows(batch, start_id)`` to ``table`` exactly once for ``epoch_id``.

    ``make_rows`` must return rows with ids start_id + 1, ...  The start is the table's
    largest id (or ``after_id`` where that is larger) when the epoch is first staged, so
    other jobs may append between epochs.  An epoch that was interrupted has to be run
    again before another job appends, as its ids are settled already.
    """
    spark = batch.sparkSession
    marker = f"{_done_dir(state)}/epoch={epoch_id}"
    if path_exists(spark, marker):
        return
    staging = f"{state}/staging/epoch={epoch_id}"
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        start = max(after_id, next_id_after(spark.read.parquet(table)))
        make_rows(batch, start).write.mode("overwrite").parquet(staging)
    fs, _ = _fs_path(spark, table)
    jvm = spark.sparkContext._jvm
    for name in list_names(spark, staging):
        if name.startswith("part-"):
            src = jvm.org.apache.hadoop.fs.Path(f"{staging}/{name}")
            dst = jvm.org.apache.hadoop.fs.Path(f"{table}/{name}")
            if not fs.exists(dst) and not fs.rename(src, dst):
                raise OSError(f"could not move {name} into {table}")
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(marker))
