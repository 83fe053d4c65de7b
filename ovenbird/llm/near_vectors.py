"""Link vectors of one label that point in almost the same direction.

1. Equal vectors form a class, which is compared once.
2. Classes are projected on many random directions. Sorted along a direction, a vector
   far out at either end has few neighbours by chance, but those that point the same way
   are still beside it. So of each direction both ends are kept, as two lists.
3. Around every vector of a list lies a window. For each pair the windows it meets in are
   counted, over all lists; how many it takes is set so that pairs at the limit are found
   with a given recall. Every vector brings its lists along, so the count is made where
   the pair first meets, and no pair is sent anywhere.
4. Pairs that meet often enough are verified by their cosine.

The chances hold for any two vectors at a given angle, whatever the others are like. How
far out the ends begin follows from the number of vectors: the more there are, the
farther out, and the more directions there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from ovenbird.llm.batches import release_shuffles
from ovenbird.llm.components import connected_components
from ovenbird.llm.top_scores import usable
from ovenbird.session import work_folder

#: Windows in which a pair at the limit meets on average, and the share of such pairs to be found.
MEETINGS, RECALL = 8.0, 0.99
#: Half a window's width, in standard deviations of what the vectors of a pair at the limit differ by.
REACH = 2.5
#: Directions computed at a time, vectors projected at a time, and vectors of a list compared at a time.
DIRECTION_BLOCK, ROW_BLOCK, LIST_BLOCK = 1024, 2048, 512
#: Lists are compared in so many turns, so that only one turn's copies of the vectors take up disk at a time.
TURNS = 4

ENTRIES = ArrayType(StructType([StructField("list", IntegerType()), StructField("place", FloatType())]))

_normal_share = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)))


def meeting_chance(cosine: float, tail: float, window: float) -> float:
    """Chance that two vectors at this cosine lie beyond ``tail`` at one end of a random direction, no farther apart than ``window``."""
    step = 0.01
    first = np.arange(tail + step / 2, tail + 7, step)
    spread = math.sqrt(max(1 - cosine * cosine, 1e-12))
    upper, lower = first + window, np.maximum(first - window, tail)
    beside = _normal_share((upper - cosine * first) / spread) - _normal_share((lower - cosine * first) / spread)
    return 2 * float((np.exp(-first * first / 2) * beside).sum()) * step / math.sqrt(2 * math.pi)


def needed_meetings(mean: float = MEETINGS, recall: float = RECALL) -> int:
    """The largest count that a pair which meets ``mean`` times on average reaches with a chance of ``recall``."""
    count, missed, chance = 0, 0.0, math.exp(-mean)
    while missed + chance <= 1 - recall:
        missed += chance
        count += 1
        chance *= mean / count
    return max(count, 1)


def search_plan(rows: int, pairs: float, cosine: float) -> tuple[float, int, float]:
    """Where the ends of a direction begin, how many directions there are, and the window's half width.

    Of all ends that give pairs at the limit enough meetings, this takes the one with the
    least work in projecting ``rows`` vectors and comparing what is left of ``pairs``.
    """
    window = REACH * math.sqrt(2 - 2 * cosine)
    plans = []
    for tail in np.arange(0.5, 6, 0.25):
        directions = math.ceil(MEETINGS / meeting_chance(cosine, tail, window))
        share = 1 - float(_normal_share(tail))
        plans.append((directions * (rows + pairs * share * share), float(tail), directions))
    _, tail, directions = min(plans)
    return tail, directions, window


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def _project(width: int, tail: float, directions: int):
    """Add to each vector the lists it is in (twice the direction's number, plus one for the lower end) and its place there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROW_BLOCK):
                batch = whole.slice(start, ROW_BLOCK)
                matrix = _matrix(batch.column("embedding"), width)
                found = []
                for block in range(0, directions, DIRECTION_BLOCK):
                    chosen = np.random.default_rng([block, width]).standard_normal((width, DIRECTION_BLOCK))[:, : directions - block]
                    places = matrix @ chosen
                    row, at = np.nonzero(np.abs(places) > tail)
                    place = places[row, at]
                    found.append((row, 2 * (block + at) + (place < 0), np.abs(place)))
                row, lists, place = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(row, kind="stable")
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(lists[order].astype(np.int32)), pa.array(place[order].astype(np.float32))], ["list", "place"])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, entries)], [*batch.schema.names, "entries"])

    return run


def frequent_pairs(lists: np.ndarray, owner: np.ndarray, place: np.ndarray, number: int, here: int, window: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``number`` vectors that meet in ``count`` windows or more, the first of them in list ``here``.

    ``owner`` and ``place`` say which vector is in each of ``lists``, and where.
    """
    order = np.argsort(lists, kind="stable")
    lists, owner, place = lists[order], owner[order], place[order]
    starts = np.flatnonzero(np.diff(lists, prepend=-1))
    lengths = np.diff(np.append(starts, len(lists)))
    met = np.zeros((number, number), np.int16)
    first = np.zeros((number, number), bool)
    for start, length in zip(starts[lengths > 1].tolist(), lengths[lengths > 1].tolist()):
        at = place[start : start + length]
        within = np.abs(at[:, None] - at) <= window
        square = np.ix_(owner[start : start + length], owner[start : start + length])
        if lists[start] == here:
            first[square] = within & (met[square] == 0)
        met[square] += within
    return np.nonzero(np.triu(first & (met >= count), 1))


def _compare(width: int, cosine: float, window: float, count: int):
    """For rows sorted by list: ``node`` with the ``number`` of its links, and ``node`` with an ``other`` one that it is tied to."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors, entries = (rows.column(c).combine_chunks() for c in ("embedding", "entries"))
        node, number, side = (rows.column(c).to_numpy() for c in ("node", "number", "side"))
        flat = entries.flatten()
        owner = np.repeat(np.arange(len(node)), np.diff(entries.offsets.to_numpy()))
        a, b = frequent_pairs(flat.field("list").to_numpy(), owner, flat.field("place").to_numpy(), len(node), rows.column("list")[0].as_py(), window, count)
        across = (side[a] < 0) | (side[a] != side[b])
        a, b = a[across], b[across]
        matrix = _matrix(vectors, width)
        near = [np.einsum("ij,ij->i", matrix[a[i : i + 65536]], matrix[b[i : i + 65536]]) >= cosine for i in range(0, len(a), 65536)]
        near = np.concatenate([np.zeros(0, bool), *near])
        a, b = a[near], b[near]
        linked = np.bincount(a, number[b], len(node)) + np.bincount(b, number[a], len(node))
        least = np.arange(len(node))
        while (least[a] != least[b]).any():  # tie each vector to the first one it is joined to
            lower = np.minimum(least[a], least[b])
            for ends in (a, b):
                np.minimum.at(least, least[ends], lower)
                np.minimum.at(least, ends, lower)
            least = least[least]
        some, tied = np.flatnonzero(linked), np.flatnonzero(least != np.arange(len(node)))
        none = pa.nulls(len(some), pa.int64())
        columns = [np.append(node[some], node[tied]), pa.concat_arrays([none, pa.array(node[least[tied]], pa.int64())]), np.append(linked[some], np.zeros(len(tied))).astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "other", "number"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "list", "low", "high")], 1)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                if end > start:
                    if held and tuple(keys[start]) != last:
                        yield links(pa.Table.from_batches(held))
                        held = []
                    held.append(batch.slice(start, end - start))
                    last = tuple(keys[start])
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _in_blocks(entries: DataFrame) -> DataFrame:
    """Rows sorted by list, a long list in pairs of blocks, each pair apart; lists of one vector are left out."""
    sizes = entries.groupBy("label", "list").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / LIST_BLOCK)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    split = entries.join(sizes.select("label", "list", blocks.alias("blocks")), ["label", "list"]).withColumn("own", own).withColumn("pair", F.explode(pairs))
    side = F.when(F.col("pair.low") == F.col("pair.high"), -1).otherwise((F.col("own") == F.col("pair.high")).cast("int"))
    group = ["label", "list", "low", "high"]
    return split.select("node", "number", "embedding", "entries", "label", "list", "pair.low", "pair.high", side.alias("side")).repartition(*group).sortWithinPartitions(*group)


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with equal ``label`` are linked when their cosine is at least ``cosine``.
    ``n_links`` counts the other vectors a vector is linked to, ``component_id`` is the
    smallest vec_id reachable by links, and the vector that bears it is ``kept``. Vectors
    without label or id, and null, empty, zero or non-finite ones, link with nothing; they
    have no links and are kept. Repeated rows count as vectors of their own, linked with
    each other. Shorter vectors count as filled up with zeros. Other columns are ignored.

    Links are found with a recall of RECALL at the limit, and a higher one above it.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "near-vectors")
    good = usable("embedding") & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = [F.xxhash64("label").alias("label"), F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.lit(1), "embedding").alias("hash_b")]
    grouped = vectors.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("number"))
    grouped.select("node", "number", "embedding", *same).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    sizes = classes.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width"))
    rows, pairs, width = sizes.agg(F.sum("rows"), F.sum(F.col("rows").cast("double") * F.col("rows")), F.max("width")).first()
    tail, directions, window = search_plan(rows or 0, pairs or 0.0, cosine)
    projected = classes.select("node", "number", "label", "embedding")
    schema = StructType([*projected.schema.fields, StructField("entries", ENTRIES)])
    projected.mapInArrow(_project(width or 1, tail, directions), schema).write.parquet(f"{folder}/lists")
    for turn in range(TURNS):
        in_turn = F.transform(F.filter("entries", lambda e: F.pmod(e["list"], F.lit(TURNS)) == turn), lambda e: e["list"].cast("long"))
        entries = spark.read.parquet(f"{folder}/lists").withColumn("list", F.explode(in_turn))
        dealt = _in_blocks(entries)
        dealt.mapInArrow(_compare(width or 1, cosine, window, needed_meetings()), "node long, other long, number long").write.parquet(f"{folder}/links/turn={turn}")
        del entries, dealt
        release_shuffles(spark)
    links = spark.read.schema("node long, other long, number long").parquet(f"{folder}/links")
    linked = links.groupBy("node").agg(F.sum("number").alias("linked"))
    joined = connected_components(links.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = classes.select("label", "hash_a", "hash_b", "node", "number").join(linked, "node", "left").join(joined, "node", "left")
    keyed = vectors.select("vec_id", *(F.when(good, c).alias(n) for c, n in zip(same, ("label", "hash_a", "hash_b"))))
    found = keyed.join(members, ["label", "hash_a", "hash_b"], "left")
    component = F.coalesce("component", "node", "vec_id")
    n_links = F.coalesce(F.coalesce("linked", F.lit(0)) + F.col("number") - 1, F.lit(0))
    return found.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_groups(spark, tables_dir: str) -> DataFrame:
    """Vectors of equal label whose cosine is at least 0.93, in groups of which one vector is kept."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
