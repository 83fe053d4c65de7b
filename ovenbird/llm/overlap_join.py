"""Group documents whose sets of word shingles overlap almost wholly.

1. Documents with equal sets form a class, which one member stands for.
2. Candidates: a set is cut into more parts than two linked sets can differ in, so
   linked sets have equal parts, by a quarter more than one. Each set may thus do without
   its most frequent parts, such as lie in passages that many documents quote, and linked
   sets still have an equal part. Documents with an equal part are put together.
3. Among candidates, a T-occurrence search finds the links: a document linked to another
   shares at least T of its shingles. Of its inverted lists the long ones are set aside;
   documents found often enough in the short ones are looked up in the long ones by
   binary search.
4. Links join documents, and with them their classes, into components.

No pair within a class is listed, and of the links among candidates only those that
join something new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ovenbird.llm.batches import map_texts, release_shuffles
from ovenbird.llm.components import connected_components
from ovenbird.llm.shingles import mixed, shingle_hashes
from ovenbird.session import work_folder

#: Ratio of the largest to the smallest set size in a band; sets in a band are cut alike.
BAND = 1.5
#: More than the bands that the smaller set of a pair can be in, given the larger, at any percent.
BANDS_APART = 16
#: Shingles of candidates that are searched together; a larger group is searched in pairs of blocks.
BLOCK_SHINGLES = 2_000_000
#: Parts are compared in so many turns, so that only one turn's shuffle files take up disk at a time.
TURNS = 4
#: How much dearer a binary search is held to be than a step of merging.
PROBE_COST = 0.05


def parts_in_band(band: int, percent: int) -> int:
    """Parts into which sets of a band are cut: a quarter more than what suffices for linked sets to have one in common.

    That is one more than they can differ in, and four fifths (rounded down) of the result.
    """
    smaller = math.ceil(BAND ** (band + 1))
    union = smaller * 100 // percent
    return -(-5 * (union - -(-union * percent // 100) + 1) // 4)


def bands_below(percent: int) -> int:
    """How many bands below its own the smaller set of a pair can be in."""
    return math.floor(math.log(100 / percent) / math.log(BAND) + 1e-9) + 1


def set_signatures(hashes: np.ndarray, counts: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A hash for every part of every set, set after set, and how many each set has: in its own band, and in each one below.

    A pair belongs to the band of its smaller set, so a set that could be the larger one
    of a pair in a band below is cut that way too.
    """
    size = np.maximum(counts, 1)
    own = np.floor(np.log(size) / np.log(BAND) + 1e-9).astype(np.int64)
    lowest = np.floor(np.log(np.maximum(-(-size * percent // 100), 1)) / np.log(BAND) + 1e-9).astype(np.int64)
    parts = np.array([parts_in_band(b, percent) for b in range(int(own.max(initial=0)) + 1)])
    set_of = np.repeat(np.arange(len(counts)), counts)
    spread = mixed(hashes)
    found = []
    for below in range(bands_below(percent) + 1):
        band = np.maximum(own - below, 0)
        chosen = (counts > 0) & (own - below >= lowest)
        number = np.where(chosen, parts[band], 0)
        start = np.cumsum(number) - number
        within = chosen[set_of]
        which = start[set_of[within]] + (hashes[within] >> np.uint64(11)) % number[set_of[within]].astype(np.uint64)
        sums = np.zeros(number.sum(), np.uint64)
        np.add.at(sums, which.astype(np.int64), spread[within])
        of = np.repeat(np.arange(len(counts)), number)
        place = np.arange(len(sums)) - start[of]
        found.append((mixed(sums + mixed((band[of] * 1_000_003 + place).astype(np.uint64))), number))
    return found


def linking_pairs(hashes: np.ndarray, counts: np.ndarray, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets that join all linked sets, found by T-occurrence search.

    ``side`` (0 or 1 a set) limits the search to pairs across two blocks. A pair whose
    sets are joined already by other pairs is left out.
    """
    number = len(counts)
    ends = np.cumsum(counts)
    set_of = np.repeat(np.arange(number, dtype=np.int32), counts)
    order = np.argsort(hashes, kind="stable")
    postings = set_of[order]
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    lengths = np.diff(np.append(begins, len(order)))
    list_of = np.empty(len(order), np.int64)
    list_of[order] = np.repeat(np.arange(len(begins)), lengths)
    joined = np.arange(number)  # of each set, the number of its group so far
    pairs = []
    for x in range(number):
        lists = list_of[ends[x] - counts[x] : ends[x]]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        if not len(lists) or lengths[lists[-1]] < 2:
            continue
        needed = -(-percent * int(counts[x]) // 100)
        longest = int(lengths[lists[-1]])
        aside = min(int(needed / (PROBE_COST * math.log2(longest) + 1)), needed - 1)
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([postings[b : b + n] for b, n in zip(begins[short], lengths[short])])
        hits, seen = np.unique(merged, return_counts=True)
        usable = (seen >= needed - aside) & (hits < x) & (joined[hits] != joined[x])
        if side is not None:
            usable &= side[hits] != side[x]
        hits, seen = hits[usable], seen[usable]
        least = np.ceil((counts[hits] + counts[x]) * percent / (100 + percent) - 1e-9)
        for left, at in zip(range(len(long), 0, -1), long):
            if not len(hits):
                break
            possible = seen + left >= least
            if not possible.all():
                hits, seen, least = hits[possible], seen[possible], least[possible]
            members = postings[begins[at] : begins[at] + lengths[at]]
            place = np.minimum(np.searchsorted(members, hits), len(members) - 1)
            seen = seen + (members[place] == hits)
        for y in hits[100 * seen >= percent * (counts[hits] + counts[x] - seen)].tolist():
            if joined[y] != joined[x]:
                pairs.append((x, y))
                joined[joined == joined[y]] = joined[x]
    return pairs


def _search(percent: int, width: int):
    """Find links in rows sorted by group: as many groups at a time as fit in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[tuple]) -> pa.RecordBatch:
            hashes, counts = shingle_hashes([r[3] for r in rows], width, lower=True)
            groups = {key: i for i, key in enumerate(dict.fromkeys(r[0] for r in rows))}
            group = np.array([groups[r[0]] for r in rows], np.uint64)
            hashes = hashes ^ mixed(np.repeat(group, counts))  # documents of different groups share nothing
            set_of = np.repeat(np.arange(len(counts)), counts)
            hashes = hashes[np.lexsort((hashes, set_of))]
            # Sides of pairs of blocks are told apart; a block with itself, or a whole group, has one side.
            crossing = np.array([r[2] for r in rows])
            found = []
            for flag in (False, True):
                chosen = np.flatnonzero((crossing >= 0) == flag)
                if len(chosen):
                    inside = np.isin(set_of, chosen)
                    found += [(chosen[a], chosen[b]) for a, b in linking_pairs(hashes[inside], counts[chosen], percent, crossing[chosen] if flag else None)]
            return pa.RecordBatch.from_arrays([pa.array([rows[p[i]][1] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("group", "doc_id", "side", "text"))):
                if held > BLOCK_SHINGLES and row[0] != rows[-1][0]:
                    yield links(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3]) // 6
        if rows:
            yield links(rows)

    return run


def write_shared_parts(sets: DataFrame, firsts: DataFrame, path: str) -> None:
    """Store parts that several of the sets in ``firsts`` have: ``doc_id``, ``band``, ``part`` and the ``number`` of sets.

    ``band`` tells a set's bands apart, and divided by BANDS_APART it is how many parts can be spared.
    """
    cuts = [c for c in sets.columns if c.startswith("parts_")]
    for turn in range(TURNS):
        bands = []
        for below, parts in enumerate(cuts):
            spared = F.size(parts) - F.floor(F.size(parts) * 4 / 5)
            chosen = F.filter(parts, lambda part: F.pmod(part, F.lit(TURNS)) == turn)
            bands.append(F.struct((BANDS_APART * spared + below).cast("int").alias("band"), chosen.alias("parts")))
        in_turn = sets.select("row", F.array(*bands).alias("bands")).join(firsts.select("row", "doc_id"), "row")
        rows = in_turn.select("doc_id", F.inline("bands")).select("doc_id", "band", F.explode("parts").alias("part"))
        number = F.count(F.lit(1)).over(Window.partitionBy("part"))
        rows.withColumn("number", number).where("number > 1").write.parquet(f"{path}/turn={turn}")
        del rows, in_turn
        release_shuffles(sets.sparkSession)


def candidate_links(shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that put together all sets with an equal part, leaving out each set's most frequent parts.

    All sets of a band have equally many parts and rank them alike, so a fifth of them can be spared.
    """
    place = F.row_number().over(Window.partitionBy("doc_id", "band").orderBy(F.desc("number"), "part"))
    rare = shared.withColumn("place", place).where(f"place > band div {BANDS_APART}")
    least = F.min("doc_id").over(Window.partitionBy("part"))
    return rare.select(F.col("doc_id").alias("a"), least.alias("b")).where("a <> b").distinct()


def overlap_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the words sequences of ``width`` they share are at
    least ``percent`` hundredths of those that either has. ``component_id`` is the
    smallest doc_id reachable by links. Words are compared with A to Z folded; a text of
    fewer words is one sequence. Documents without words (null and empty texts) are
    linked with nothing. Repeated rows are returned repeatedly. A row without doc_id
    links nothing by itself but gets the component of documents equal to it.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "overlap-join")
    fields = [StructField(n, LongType()) for n in ("n_shingles", "hash_a", "hash_b")] + [StructField(f"parts_{below}", ArrayType(LongType())) for below in range(bands_below(percent) + 1)]

    def prepare():
        def compute(texts: list[str]) -> list[pa.Array]:
            hashes, counts = shingle_hashes(texts, width, lower=True)
            full = np.append(hashes, np.uint64(0))
            starts = np.cumsum(counts) - counts
            sums = [np.where(counts > 0, np.add.reduceat(x, starts), 0).astype(np.uint64) for x in (full, mixed(full + np.uint64(1)))]
            cuts = [pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), p.view(np.int64)) for p, n in set_signatures(hashes, counts, percent)]
            return [pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums), *cuts]

        return compute

    map_texts(docs, ["doc_id"], fields, prepare).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    same = ["n_shingles", "hash_a", "hash_b"]
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row")))
    sets.where("n_shingles > 0").groupBy(*same).agg(first.alias("first")).select(*same, F.col("first.doc_id").alias("first_id"), "first.row").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = classes.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "row", *same)
    release_shuffles(spark)
    write_shared_parts(sets, firsts, f"{folder}/shared")
    connected_components(candidate_links(spark.read.parquet(f"{folder}/shared"))).write.parquet(f"{folder}/groups")
    release_shuffles(spark)
    groups = spark.read.parquet(f"{folder}/groups").join(firsts.select(F.col("doc_id").alias("node"), *same), "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    placed = groups.join(blocks, "component").withColumn("own", own).select("node", "own", "component", F.explode(pairs).alias("pair"))
    side = F.when(F.col("pair.low") == F.col("pair.high"), -1).otherwise((F.col("own") == F.col("pair.high")).cast("int"))
    placed = placed.select(F.col("node").alias("doc_id"), F.xxhash64("component", "pair.low", "pair.high").alias("group"), side.alias("side"))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").dropDuplicates(["doc_id"])
    searched = texts.join(placed, "doc_id").repartition("group").sortWithinPartitions("group", "doc_id")
    links = searched.mapInArrow(_search(percent, width), StructType([StructField("a", LongType()), StructField("b", LongType())]))
    joined = connected_components(links)
    members = classes.drop("row").join(joined, classes["first_id"] == joined["node"], "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(members, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def overlap_groups(spark, tables_dir: str) -> DataFrame:
    """Documents that share at least nine tenths of their sequences of three words."""
    return overlap_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=90, width=3)
