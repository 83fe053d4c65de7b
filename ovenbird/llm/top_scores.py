"""Find the exact best matches of many query vectors by inner product.

Scores are integers. Instead of sorting them, every pass counts how many scores of a
query fall into each bin of a range, over all candidates; the bin that holds the k-th
score is the next pass's range, until it is a single value. A last pass keeps what
scores higher, and of the ties at that value the smallest ids.

Vectors are worked on in blocks: a task scores a block of queries against a block of
candidates as one product of matrices. Scores are computed anew in each pass, not kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.session import work_folder

#: Rows in a block of queries and of candidates, and bins of a histogram.
QUERY_BLOCK, CANDIDATE_BLOCK, BINS = 1024, 4096, 64
#: Integers up to here are exact in floating point.
EXACT = 1 << 53


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(rows: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block; short vectors are filled up with zeros."""
    ids, vectors = rows.field("vec_id").to_numpy(), rows.field("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(ids), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return ids, matrix


def _scored(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Query ids, candidate ids, scores (own row: marked), and the batch's row, for each pair of blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            queries, a = _matrix(row.column("queries").flatten(), width)
            ids, b = _matrix(row.column("candidates").flatten(), width)
            exact = np.abs(a).sum(1).max(initial=0) * np.abs(b).max(initial=0) < EXACT
            scores = (a @ b.T).astype(np.int64) if exact else a.astype(np.int64) @ b.astype(np.int64).T
            yield queries, ids, scores, queries[:, None] == ids, row


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    Components become ``floor(scale * x)``. Ties go to the smaller ``vec_id``; a query
    with fewer other rows gets all of them. Vectors that are null, hold null or aren't
    finite take no part, nor do rows without ``vec_id``; rows with the query's own id
    aren't its candidates. Shorter vectors count as filled up with zeros. Scores have to
    fit in 64 bits.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "top-scores")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"), is_query.alias("is_query"))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    facts = good.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector")), F.max(size)).first()
    rows, queries, width, longest = facts[0], facts[1], facts[2] or 0, facts[3] or 0.0

    def blocks(chosen: DataFrame, count: int, rows_each: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(count / rows_each))))
        packed = chosen.groupBy(number.alias(f"{name}_block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))
        packed.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sides = blocks(good.where("is_query"), queries, QUERY_BLOCK, "queries"), blocks(good, rows, CANDIDATE_BLOCK, "candidates")
    every = F.expr(f"sequence(0L, {max(1, math.ceil(queries / QUERY_BLOCK)) - 1}L)")
    asked = sides[1].withColumn("queries_block", F.explode(every))

    def pairs(state: DataFrame) -> DataFrame:
        """Every block of queries, with the state of each, beside every block of candidates."""
        held = F.pmod(F.xxhash64("query_id"), F.lit(max(1, math.ceil(queries / QUERY_BLOCK)))).alias("queries_block")
        states = state.groupBy(held).agg(F.collect_list(F.struct("query_id", "low", "above")).alias("states"))
        joined = asked.join(sides[0].join(states, "queries_block"), "queries_block")
        return joined.repartition(F.col("queries_block"), F.col("candidates_block")).select("queries", "candidates", "states")

    def bounds(row: pa.RecordBatch, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lower end of each query's range, and how many scores lie above the range."""
        states = row.column("states").flatten()
        order = np.argsort(states.field("query_id").to_numpy())
        place = order[np.searchsorted(states.field("query_id").to_numpy(), ids, sorter=order)]
        return states.field("low").to_numpy()[place], states.field("above").to_numpy()[place]

    def histogram(step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, _, scores, own, row in _scored(batches, width):
                bins = (scores - bounds(row, ids)[0][:, None]) // step
                inside = (bins >= 0) & (bins < BINS) & ~own
                counts = np.bincount((np.arange(len(ids))[:, None] * BINS + bins)[inside], minlength=len(ids) * BINS)
                full = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[full // BINS], full % BINS, counts[full])], ["query_id", "bin", "number"])

        return run

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries_, ids, scores, own, row in _scored(batches, width):
            low, above = bounds(row, queries_)
            order = np.argsort(ids, kind="stable")
            ids, scores, own = ids[order], scores[:, order], own[:, order]
            ties = (scores == low[:, None]) & ~own
            ties &= np.cumsum(ties, 1) <= k - above[:, None]
            query, at = np.nonzero(((scores > low[:, None]) & ~own) | ties)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (queries_[query], ids[at], scores[query, at])], ["query_id", "vec_id", "score"])

    reach = int(longest) + 1  # no score is larger, by the longest vector's length
    step = BINS ** max(0, math.ceil(math.log(2 * reach + 1, BINS) - 1))
    while BINS * step < 2 * reach + 1:
        step *= BINS
    state = good.where("is_query").select(F.col("vec_id").alias("query_id"), F.lit(-reach).cast("long").alias("low"), F.lit(0).cast("long").alias("above")).distinct()
    downward = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while step:
        counted = pairs(state).mapInArrow(histogram(step), "query_id long, bin long, number long").groupBy("query_id", "bin").agg(F.sum("number").alias("number"))
        reached = state.join(counted, "query_id").withColumn("until", F.col("above") + F.sum("number").over(downward))
        # The first bin from above that reaches k, or else the lowest one with scores.
        found = reached.groupBy("query_id").agg(
            F.coalesce(F.max(F.when(F.col("until") >= k, F.struct("bin", "low", (F.col("until") - F.col("number")).alias("above")))), F.min(F.struct("bin", "low", (F.col("until") - F.col("number")).alias("above")))).alias("at")
        )
        found.select("query_id", (F.col("at.low") + F.col("at.bin") * step).alias("low"), "at.above").write.parquet(f"{folder}/state-{step}")
        state = spark.read.parquet(f"{folder}/state-{step}")
        step //= BINS
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = pairs(state).mapInArrow(best, "query_id long, vec_id long, score long").withColumn("rank", rank)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_scores(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
