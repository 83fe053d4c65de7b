"""Neighbours and running numbers in ordered data, without a window per key.

A window over one sensor's or one user's rows puts them all into one task, and one key
may hold a large share of a table.  Here every row gets its place in one global order
instead (see :mod:`ovenbird.operators.identity`), which ranges of rows compute side by
side.  What follows or precedes a row is then found by a join on places, and a row's
number within its key is its place less that of the key's first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.identity import with_identity


def with_neighbour(rows: DataFrame, key: str, columns: dict[str, str], offset: int = 1,
                   place: str = "place") -> DataFrame:
    """Add columns of the row ``offset`` places on, if it has the same ``key``.

    ``columns`` maps each column to the name of its neighbour's value, which is NULL
    where there is no such row; ``has_neighbour`` tells the two apart.  ``place`` must be
    dense over all ``rows``.
    """
    other = rows.select((F.col(place) - offset).alias(place), F.col(key).alias("_key"),
                        *[F.col(c).alias(f"_{name}") for c, name in columns.items()])
    joined = rows.join(other, place, "left")
    same = F.coalesce(F.col("_key") == F.col(key), F.lit(False))
    return joined.select(*[F.col(c) for c in rows.columns], same.alias("has_neighbour"),
                         *[F.when(same, F.col(f"_{name}")).alias(name)
                           for name in columns.values()])


def numbered_within(rows: DataFrame, key: str, number: str, place: str = "place") -> DataFrame:
    """Number the rows of each ``key`` from 1 in order of ``place``; adds ``rank`` over all rows."""
    ranked = with_identity(rows, [place], id_column="rank")
    starts = ranked.groupBy(key).agg(F.min("rank").alias("_start"))
    return (ranked.join(starts, key)
            .withColumn(number, F.col("rank") - F.col("_start") + 1).drop("_start"))


def with_runs(placed: DataFrame, chosen: Column, run: str = "run") -> DataFrame:
    """The ``chosen`` rows of ``placed`` with a number that unbroken runs of them share.

    ``placed`` comes from :func:`with_identity` and is still in order.  A row's place less
    its rank among the chosen ones is the number of other rows before it, which stays
    the same until the run is broken.
    """
    ranked = with_identity(placed.where(chosen), id_column="_rank")
    return ranked.withColumn(run, F.col("place") - F.col("_rank")).drop("_rank")
