"""Keyed changes to a table, computed as a new DataFrame.

Parquet tables cannot be updated in place, so each change produces the new
table, which the caller writes to a new location and swaps in
(:func:`ovenbird.sources.tables.replace_table`), or appends when it only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConflictError(ValueError):
    """An insert would create a NULL or repeated key; nothing is written."""


def update_by_key(current: DataFrame, updates: DataFrame, key: str,
                  columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` on rows of ``current`` whose ``key`` matches exactly.

    Other rows and columns are unchanged, keys only in ``updates`` are ignored
    (this is not an upsert) and the row count stays the same.  ``updates`` must
    hold at most one row per key.  A ``matched`` flag, not ``coalesce``, decides,
    so an update can also set a value to NULL.  This is one left join; adaptive
    execution broadcasts ``updates`` when it turns out small.
    """
    new = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns],
                         F.lit(True).alias("_matched"))
    joined = current.join(new, key, "left")
    out = []
    for field in current.schema.fields:
        if field.name in columns:
            c = (F.when(F.col("_matched"), F.col(f"_new_{field.name}").cast(field.dataType))
                 .otherwise(F.col(field.name)))
        else:
            c = F.col(field.name)
        out.append(c.alias(field.name))
    return joined.select(*out)


def key_conflicts(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys of ``new`` that are NULL, repeated within ``new`` or already in ``current``."""
    null_keys = new.where(F.col(key).isNull()).select(F.lit("null_key").alias("problem"),
                                                     F.col(key))
    repeated = (new.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(F.lit("repeated_key").alias("problem"), key))
    existing = (new.select(key).join(current.select(key), key, "left_semi")
                .select(F.lit("existing_key").alias("problem"), key))
    return null_keys.unionByName(repeated).unionByName(existing)


def insert_unique(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``current`` plus ``new`` (columns aligned, missing ones NULL), or raise on any conflict.

    One NULL, repeated or existing key fails the whole insert with
    :class:`KeyConflictError`, before anything is written.
    """
    first = key_conflicts(current, new, key).limit(1).collect()
    if first:
        raise KeyConflictError(f"insert rejected: {first[0]['problem']} {first[0][key]!r}")
    aligned = new.select(*[F.col(f.name).cast(f.dataType) if f.name in new.columns
                           else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in current.schema.fields])
    return current.unionByName(aligned)
