"""How many tasks a step needs so that none holds more than a bounded number of rows.

Parquet and shuffled rows are packed so tightly that a task of a usual size in bytes may
unfold to tens of millions of rows in memory.  Steps that hold or sort their rows are
therefore dealt out by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000

# Rows dealt out to at most this many tasks are written to a file for each as they are read.
# For more, a task holds and sorts all that it deals out, which is gigabytes for packed files.
TASKS_WITHOUT_SORT = 200

# Tasks take up to this many rows before there are more of them than that.
MOST_ROWS_PER_TASK = 5_000_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks for ``rows``, counted first: all cores, and more once those would hold too many."""
    count = rows.count()
    return max(rows.sparkSession.sparkContext.defaultParallelism,
               min(TASKS_WITHOUT_SORT, -(-count // ROWS_PER_TASK)),
               -(-count // MOST_ROWS_PER_TASK))
