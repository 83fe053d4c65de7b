"""Tables as Parquet folders (or JDBC tables) and the writes the jobs need.

- :func:`ensure_table` creates a table once and never alters an existing one.
- :func:`append_rows` appends a batch in one job; Spark's output committer only
  publishes the batch's files when every task has succeeded, so a failed batch
  leaves no rows behind.
- :func:`replace_table` writes a whole new table to a staging folder and swaps
  it in with two renames.  A plan that reads a folder must never overwrite that
  same folder: the write would delete its own input first.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _known_schemas() -> dict[str, T.StructType]:
    from ovenbird.schemas import CUSTOMERS, RAW_READINGS, SENSOR_READINGS
    return {"raw_readings": RAW_READINGS, "sensor_readings": SENSOR_READINGS,
            "customers": CUSTOMERS}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table; filters and projections reach the scan.

    Tables whose layout the jobs rely on are read with their explicit schema, so
    a file with a drifted column type fails the scan instead of being reinterpreted.
    """
    reader = spark.read
    schema = _known_schemas().get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table(spark: SparkSession, target: str, *, jdbc: dict[str, str] | None = None,
               split_expr: str | None = None, splits: int | None = None,
               pending_only: bool = False) -> DataFrame:
    """Read a keyed table in parallel splits; the rows do not depend on the split.

    For a Parquet ``target`` the splits are file splits sized by
    ``spark.sql.files.maxPartitionBytes``.  For a JDBC table (``jdbc`` holds
    ``url``, ``driver`` and credentials; ``target`` is the table name) the rows are
    divided into ``splits`` predicates ``MOD(split_expr, splits) = i``, where
    ``split_expr`` is a non-negative integer expression in the database's dialect,
    for example ``CRC32(user_id)`` on MySQL.  Hashing a text key balances the
    splits even when key values are skewed, unlike value ranges.  ``pending_only``
    keeps rows whose ``credit_score`` is NULL; the filter is pushed into the scan.
    """
    if jdbc is None:
        df = spark.read.parquet(target)
    else:
        options = dict(jdbc)
        url = options.pop("url")
        if split_expr and splits and splits > 1:
            predicates = [f"MOD({split_expr}, {splits}) = {i}" for i in range(splits)]
            df = spark.read.jdbc(url, target, predicates=predicates, properties=options)
        else:
            df = spark.read.jdbc(url, target, properties=options)
    if pending_only:
        df = df.where(F.col("credit_score").isNull())
    return df


# ---------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem, so HDFS, S3A and local paths all work)
# ---------------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it is absent)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def _sibling(path: str, label: str) -> str:
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/_{label}-{name}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------------------
# Table writes
# ---------------------------------------------------------------------------

def conform(df: DataFrame, schema: T.StructType,
            defaults: dict[str, Column] | None = None,
            max_chars: dict[str, int] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order and types.

    Columns missing from ``df`` take their default (or NULL).  A text value longer
    than its ``max_chars`` limit (a VARCHAR(n) column) fails the job with a clear
    error instead of being cut, so the batch is rejected whole.
    """
    defaults = defaults or {}
    max_chars = max_chars or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if field.name in defaults:
                c = F.coalesce(c, defaults[field.name])
        else:
            c = defaults.get(field.name, F.lit(None))
        c = c.cast(field.dataType)
        limit = max_chars.get(field.name)
        if limit is not None:
            c = F.when(F.length(c) > limit, F.raise_error(F.concat(
                F.lit(f"value too long for {field.name} VARCHAR({limit}): "), c))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created.

    An existing table is left exactly as it is, rows and schema.
    """
    if path_exists(spark, path):
        return False
    staging = _sibling(path, "creating")
    spark.createDataFrame([], schema).write.parquet(staging)
    _rename(spark, staging, path)
    return True


def ensure_catalog_table(spark: SparkSession, name: str, columns: dict[str, str],
                         location: str | None = None) -> DataFrame:
    """Define table ``name`` in Spark's catalog unless it exists, and return it.

    ``columns`` maps names to SQL types, with VARCHAR lengths and defaults, both of which
    Spark enforces on inserts.  With ``location`` the rows there become the table's; they
    are left as they are.
    """
    fields = ", ".join(f"`{column}` {kind}" for column, kind in columns.items())
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet{place}")
    return spark.table(name)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` in one job (all or nothing)."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> str | None:
    """Replace the table at ``path`` with ``df``; returns where the old table went.

    ``df`` is written to a staging folder first, so it may read ``path`` itself.
    Only after the write has committed are the folders swapped; if the swap fails
    the old table is put back.  The previous version is kept beside the table
    (``_replaced-<name>-...``) for the owner to inspect or remove.
    """
    spark = df.sparkSession
    staging = _sibling(path, "staging")
    df.write.parquet(staging)
    previous = None
    if path_exists(spark, path):
        previous = _sibling(path, "replaced")
        _rename(spark, path, previous)
    try:
        _rename(spark, staging, path)
    except Exception:
        if previous is not None:
            _rename(spark, previous, path)
        raise
    return previous
