"""Warehouse and customer tables held in a SQL database, reached through JDBC.

Spark moves the rows; statements that must run once in the database (DDL, the
final set-based publish of a staged batch) go through a caller-supplied
``execute(sql)``, for example a function that opens a DB-API connection and
commits.  Writes from Spark commit per partition, so batches that must be all or
nothing are first written to a staging table and published with one statement.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

Execute = Callable[[str], None]


def ensure_table(execute: Execute, table: str, columns: dict[str, str],
                 key: str | None = None) -> None:
    """CREATE TABLE IF NOT EXISTS with the given column types; an existing table is kept."""
    cols = [f"{name} {sql_type}" for name, sql_type in columns.items()]
    if key:
        cols.append(f"PRIMARY KEY ({key})")
    execute(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)})")


def _stage(df: DataFrame, url: str, table: str, properties: dict[str, str],
           batch_size: int) -> str:
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, staging, properties=properties))
    return staging


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                execute: Execute, batch_size: int = 10000) -> None:
    """Append ``df`` in one database transaction: stage it, then INSERT ... SELECT once."""
    staging = _stage(df, url, table, properties, batch_size)
    cols = ", ".join(df.columns)
    try:
        execute(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
    finally:
        execute(f"DROP TABLE {staging}")


def replace_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10000) -> None:
    """Empty the table keeping its definition (TRUNCATE), then load ``df``."""
    (df.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def update_by_key(updates: DataFrame, url: str, table: str, key: str, columns: list[str],
                  properties: dict[str, str], execute: Execute,
                  batch_size: int = 10000) -> None:
    """Set ``columns`` where ``key`` matches, in one set-based statement (not an upsert)."""
    staging = _stage(updates.select(key, *columns), url, table, properties, batch_size)
    sets = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{key} = {table}.{key})"
                     for c in columns)
    try:
        execute(f"UPDATE {table} SET {sets} "
                f"WHERE {key} IN (SELECT {key} FROM {staging})")
    finally:
        execute(f"DROP TABLE {staging}")
