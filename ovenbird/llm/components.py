"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.session import work_folder


#: Far more rounds than any graph should take.
ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (columns a, b).

    Every round ties the larger neighbours of a node to its smallest neighbour, then the
    smaller ones, until each component is a star. Rounds grow with the logarithm of the
    longest path. Each round's links are written to the shared work folder, so that a
    lost executor costs no more than a round. Nothing is gathered on the driver but
    two numbers a round.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for number in range(ROUNDS):
        path = f"{folder}/{number}"
        current.write.parquet(path)
        stored = spark.read.parquet(path)
        state = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stored.union(stored.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(root, "a").where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        current = smaller.union(root.select("a", F.col("_least").alias("b"))).distinct()
    else:
        raise RuntimeError(f"components are still changing after {ROUNDS} rounds")
    return stored.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stored.select("b", "b").distinct())
