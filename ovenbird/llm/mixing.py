"""Mix documents of several sources to target weights by systematic sampling.

Each source's target says how many copies of a document are expected. These expected
copies are summed along the source, one random offset is added, and a document is
taken once for every whole number that the sum crosses at it. A source so yields its
target closely, and no document more often than its expected copies rounded up.

The running sums don't need a source in one task: a source is cut into buckets, ranks
are counted within a bucket, and the rows of the buckets before it are added.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: About how many documents a bucket holds.
BUCKET_ROWS = 10_000
#: Random offsets tried for each source.
OFFSETS = 32


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its rows, size, and target size.

    Sources are ordered by name (null last) and weigh ``weights``, repeating. Together
    they are to yield ``share`` of all sizes; none yields over ``most`` times its own,
    and what it can't yield goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    # In order of how soon they are full: the level that suits all from a source on, if those before it are full.
    order = Window.orderBy("_full", "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0.0))
    level = (share * F.sum("source_size").over(every) - before("_cap")) / (F.sum("_weight").over(every) - before("_weight"))
    levels = (
        totals.withColumns({"_weight": weight, "_cap": F.col("source_size") * most})
        .withColumn("_full", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
    )
    suits = F.when(F.col("_level") <= F.col("_full"), F.col("_full"))
    chosen = F.min_by("_level", suits).over(every)
    return levels.withColumn("_chosen", chosen).select(
        "source", "source_rows", "source_size", F.least("_cap", F.coalesce(F.col("_chosen") * F.col("_weight"), "_cap")).alias("target")
    )


def _placed(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``sized`` with its source's row of ``targets`` and ``_place``: its position, from 1, in a random order of its source."""
    plan = targets.withColumnRenamed("source", "_source")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("source_rows") / BUCKET_ROWS))
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["_source"])).drop("_source").withColumn("_bucket", bucket)
    keys = sized.select("source", "doc_id")
    counts = keys.join(plan, keys["source"].eqNullSafe(plan["_source"])).groupBy("source", bucket.alias("_bucket")).count()
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.select(F.col("source").alias("_source"), F.col("_bucket").alias("_number"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("source", "_bucket").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size"))
    ranked = rows.withColumn("_rank", rank)
    joined = ranked.join(buckets, ranked["source"].eqNullSafe(buckets["_source"]) & (ranked["_bucket"] == buckets["_number"]))
    return joined.withColumn("_place", F.col("_before") + F.col("_rank")).drop("_source", "_bucket", "_number", "_before", "_rank")


def _copies(offset: Column) -> Column:
    """Whole numbers that the sum of expected copies crosses at a document."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda place: F.floor(place * expected + offset)
    return F.least(crossed(F.col("_place")) - crossed(F.col("_place") - 1), F.ceil(expected))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42
) -> DataFrame:
    """The rows of ``docs`` with ``size`` (words), ``source_size``, ``target`` (of the source) and ``copies`` to take.

    Of OFFSETS random offsets each source takes the one that brings it nearest its
    target, which matters where a few long documents hold much of a small source. A
    null text has size 0, and null is a source of its own. The same documents and seed
    give the same copies. Columns of ``docs`` with these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_rows", "source_size", "target", "copies")]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    targets = source_targets(docs.select("source", size), weights, share, most)
    offsets = [random.Random(seed * OFFSETS + i).randrange(1 << 16) / (1 << 16) for i in range(OFFSETS)]
    yields = _placed(docs.select("doc_id", "source", size), targets, seed).groupBy("source").agg(
        F.first("target").alias("_wanted"), *(F.sum(_copies(F.lit(o)) * F.col("size")).alias(f"_yield{i}") for i, o in enumerate(offsets))
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"_yield{i}") - F.col("_wanted")).alias("miss"), F.lit(o).alias("offset")) for i, o in enumerate(offsets)))
    chosen = yields.select("source", F.array_min(misses)["offset"].alias("_offset"))
    plan = targets.join(chosen.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named"))).drop("_named")
    return _placed(docs.select(*kept, size), plan, seed).select(*kept, "size", "source_size", "target", _copies(F.col("_offset")).cast("int").alias("copies"))


def mix_report(spark, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
