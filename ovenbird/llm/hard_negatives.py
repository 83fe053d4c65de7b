"""Mine hard negatives: vectors of other labels that score almost as high as a positive one.

Anchors are compared with all rows, block by block. A block's scores are a product of
integer matrices, computed by Strassen's recursion: seven products of quarters instead of
eight, and exact additions.

There are two passes. The first keeps each anchor's best rows of the same label, its
positives. Each positive's score sets a window, and the second pass keeps the best rows of
other labels in each window. What is kept is a heap of bounded size, which a block fills
and which can be merged with those of other blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbird.llm.top_scores import usable
from ovenbird.session import work_folder

#: Anchors and candidates in a block, and how many of each are multiplied at a time.
ANCHOR_BLOCK, CANDIDATE_BLOCK, TILE = 4096, 8192, 512
#: Matrices with a side of this length or less are multiplied directly.
LEAF = 32
NOTHING = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices; sides of odd length are filled up with zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (n // 2 for n in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both, lower, left = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    right, upper = product(a22, b21 - b11), product(a11 + a12, b22)
    last, first = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + right - upper + first
    out[:r, c:] = left + upper
    out[r:, :c] = lower + right
    out[r:, c:] = both - lower + left + last
    return out[:rows, :columns]


class Heaps:
    """The best ``size`` scores of each of ``count`` owners; ties go to the smaller id."""

    def __init__(self, count: int, size: int):
        self.size = size
        self.owner, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(count, NOTHING)  # what a score has to reach to get in

    def merge(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score, ids = (np.concatenate(x) for x in ((self.owner, owner), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
        kept = rank < self.size
        self.owner, self.score, self.id = owner[kept], score[kept], ids[kept]
        full = rank == self.size - 1
        self.least[owner[full]] = score[full]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _each_tile(anchors: pa.Table, candidates: pa.Table, width: int, visit: Callable) -> None:
    """Call ``visit`` with the anchors' places, and the ids, whether the label is the same, and the scores of some candidates."""
    ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
    names, own = (anchors.column(c).to_numpy() for c in ("anchor_id", "anchor_label"))
    left = _matrix(anchors.column("anchor_vector").combine_chunks(), width)
    right = _matrix(candidates.column("vector").combine_chunks(), width)
    for row in range(0, len(left), TILE):
        for column in range(0, len(right), TILE):
            part = slice(column, column + TILE)
            scores = product(left[row : row + TILE], right[part].T)
            other = names[row : row + TILE, None] != ids[part]
            visit(np.arange(row, row + len(scores)), ids[part], other, own[row : row + TILE, None] == labels[part], scores)


def _positives(width: int, positives: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = Heaps(len(anchors), positives)

        def visit(places, ids, other, same, scores):
            a, c = np.nonzero(other & same & (scores >= heaps.least[places, None]))
            heaps.merge(places[a], scores[a, c], ids[c])

        if len(candidates):
            _each_tile(anchors, candidates, width, visit)
        names = anchors.column("anchor_id").to_numpy()
        return pa.table({"anchor_id": names[heaps.owner], "positive_id": heaps.id, "positive_score": heaps.score})

    return run


def _negatives(width: int, negatives: int, percent: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        windows = anchors.column("positives").combine_chunks()
        found = windows.flatten()
        ids_, positive = found.field("positive_id").to_numpy(), found.field("positive_score").to_numpy()
        ends = windows.offsets.to_numpy() - windows.offsets.to_numpy()[:1]
        heaps = Heaps(len(positive), negatives)

        def visit(places, ids, other, same, scores):
            candidate = other & ~same
            count = np.diff(ends)[places]
            for k in range(int(count.max(initial=0))):  # the k-th positive of each anchor that has one
                rows = np.flatnonzero(count > k)
                window = ends[places[rows]] + k
                high = positive[window][:, None]
                some = scores[rows]
                inside = candidate[rows] & (some <= high) & (100 * some >= percent * high) & (some >= heaps.least[window][:, None])
                a, c = np.nonzero(inside)
                heaps.merge(window[a], some[a, c], ids[c])

        if len(candidates):
            _each_tile(anchors, candidates, width, visit)
        names = np.repeat(anchors.column("anchor_id").to_numpy(), np.diff(ends))
        of = heaps.owner
        return pa.table({"anchor_id": names[of], "positive_id": ids_[of], "positive_score": positive[of], "negative_id": heaps.id, "negative_score": heaps.score})

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Components become ``floor(scale * x)``, and a score is the inner product with the
    anchor. An anchor's positives are its ``positives`` best other rows of the same label.
    For each, the ``negatives`` best rows of other labels are given that score at least
    ``percent`` hundredths of the positive and no more than it. Ties go to the smaller
    vec_id; where there are fewer rows, all are given.

    Rows without vec_id or label, and vectors that are null, hold null or aren't finite
    take no part. Of anchor rows with one vec_id the one that sorts first is used; repeated
    candidates stay. Shorter vectors count as filled up with zeros. A hundred times a score
    has to fit in 64 bits.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "hard-negatives")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    good = usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    shaped = vectors.where(good).select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    shaped.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    count, anchor_count, width = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    anchor_blocks, blocks = anchor_count // ANCHOR_BLOCK + 1, count // CANDIDATE_BLOCK + 1
    chosen = rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = chosen.select("anchor_id", F.col("row.label").alias("anchor_label"), F.col("row.vector").alias("anchor_vector"))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def compare(asked: DataFrame, function: Callable, schema: str) -> DataFrame:
        """Each block of anchors with each block of candidates, in a task that holds no more than these two."""
        left = asked.withColumn("anchors", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int")).withColumn("candidates", every(blocks))
        right = rows.drop("is_anchor").withColumn("candidates", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("anchors", every(anchor_blocks))
        return left.groupBy("anchors", "candidates").cogroup(right.groupBy("anchors", "candidates")).applyInArrow(function, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    some = compare(anchors, _positives(width or 1, positives), "anchor_id long, positive_id long, positive_score long")
    taken = some.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    listed = taken.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    anchors.join(listed, "anchor_id").write.parquet(f"{folder}/positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = compare(spark.read.parquet(f"{folder}/positives"), _negatives(width or 1, negatives, percent), schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
