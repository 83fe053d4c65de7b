"""Remove passages that repeat across or within documents, exactly to the byte.

A byte goes if some 100-byte string over it also starts earlier. The index is a family
of levels, each a sorted table of suffixes. A new batch of documents gets its own table,
which is scanned together with the levels for suffixes that agree; levels of about equal
size are merged first, so their number grows with the logarithm of the batches.

Not every suffix is listed. Every 100-byte string names one of its own positions, the one
whose next 32 bytes hash lowest, so equal strings name the same one, and only positions
so named enter the table: about one in 35. A suffix stands in the table as hashes: of its
first 32 bytes, by which it is sorted, and of all strings that name it, taken together.

- If both hashes agree with an earlier entry, all those strings are repeats.
- If only the first does, some may be; just those are then compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ovenbird.llm.batches import release_shuffles
from ovenbird.llm.shingles import BYTE_CODES, mixed
from ovenbird.session import work_folder
from ovenbird.sources.tables import _fs_path

#: Bytes of a string that counts as a repeat, and of the part by which suffixes are sorted.
LENGTH, HEAD = 100, 32
CHOICES = LENGTH - HEAD + 1
#: Bits for a position within a chunk; longer texts are cut into overlapping chunks.
PLACE_BITS = 18
CHUNK = 1 << PLACE_BITS
BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE, and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(CHUNK, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))


class Chunk:
    """Some texts' bytes, with hashes of any stretch of them."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        power, self.inverse = _powers()
        self.codes = BYTE_CODES[self.data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * power[: len(self.data)])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def suffixes(self, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the strings that start at ``starts`` (ascending): runs that name the same position.

        Returns the run's first start, how many starts it has, and the two hashes.
        """
        places = np.arange(len(self.data) - HEAD + 1)
        order = self.hashes(places, places + HEAD) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places.astype(np.uint64)
        span, least = 1, order
        while span * 2 <= CHOICES:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(order) - CHOICES + 1], least[CHOICES - span :])
        named = (least[starts] & np.uint64(CHUNK - 1)).astype(np.int64)
        new = np.flatnonzero(np.diff(named, prepend=-1) | (np.diff(starts, prepend=-9) != 1))
        first, named = starts[new], named[new]
        count = np.diff(np.append(new, len(starts)))
        whole = self.hashes(first, first + count + LENGTH - 1)
        return first, count, self.hashes(named, named + HEAD), mixed(whole + (named - first).astype(np.uint64))


def _chunks(texts: list[bytes]) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of texts with the starts of all their strings; each part's row, offset in its text, and place in the chunk."""
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    step = CHUNK - LENGTH

    def packed():
        sizes = np.array([len(p[2]) for p in parts])
        begins = np.cumsum(sizes) - sizes
        starts = np.concatenate([np.arange(b, b + n - LENGTH + 1) for b, n in zip(begins, sizes)])
        return Chunk([p[2] for p in parts]), starts, np.array([p[:2] for p in parts]), begins

    for row, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, step):
            part = text[at : at + step + LENGTH - 1]
            if held + len(part) > CHUNK:
                yield packed()
                parts, held = [], 0
            parts.append((row, at, part))
            held += len(part)
    if parts:
        yield packed()


ENTRY = "head long, strings long, doc_id long, start int, number int, known boolean"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix table rows of documents; those that agree with an earlier one of the same batch are marked as known repeats."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        found = []
        for chunk, starts, parts, begins in _chunks([t.encode() for t in batch.column("text").to_pylist()]):
            first, number, head, strings = chunk.suffixes(starts)
            part = np.searchsorted(begins, first, side="right") - 1
            found.append((head, strings, ids[parts[part, 0]], first - begins[part] + parts[part, 1], number))
        if not found:
            continue
        head, strings, doc, start, number = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, doc, strings))
        known = np.zeros(len(order), bool)
        before, after = order[:-1], order[1:]
        known[after] = (strings[before] == strings[after]) & ((doc[before] != doc[after]) | (start[before] != start[after]))
        head = np.where(known, mixed(doc.astype(np.uint64) * np.uint64(BASE) + start.astype(np.uint64)), head)  # they needn't meet
        arrays = [head.view(np.int64), strings.view(np.int64), doc, start.astype(np.int32), number.astype(np.int32), known]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["head", "strings", "doc_id", "start", "number", "known"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each string in the stretches ``runs`` of each text; of equal ones in a batch the first, and marked repeats."""
    for batch in batches:
        ids, found = batch.column("doc_id").to_numpy(), []
        runs = [[(r["start"], r["number"]) for r in row] for row in batch.column("runs").to_pylist()]
        pieces, owner = [], []
        for row, (text, wanted) in enumerate(zip(batch.column("text").to_pylist(), runs)):
            data = text.encode()
            for start, number in sorted(wanted):
                pieces.append(data[start : start + number + LENGTH - 1])
                owner.append((ids[row], start))
        for chunk, starts, parts, begins in _chunks(pieces):
            part = np.searchsorted(begins, starts, side="right") - 1
            of = np.array(owner)[parts[part, 0]]
            found.append((chunk.hashes(starts, starts + LENGTH), of[:, 0], of[:, 1] + starts - begins[part] + parts[part, 1]))
        if found:
            hashes, doc, start = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((start, doc, hashes))
            known = np.zeros(len(order), bool)
            before, after = order[:-1], order[1:]
            known[after] = (hashes[before] == hashes[after]) & ((doc[before] != doc[after]) | (start[before] != start[after]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.view(np.int64), doc, start.astype(np.int32), known)], ["string", "doc_id", "start", "known"])


FOUND = ("doc_id", "start", "number", "new", "first", "several")


#: A scan's rows by use: entries of the new level, findings, or both.
SCAN = "head long, strings long, doc_id long, start int, number int, new boolean, first boolean, several boolean, use string"


class SuffixLevels:
    """The index: levels of suffix tables in a folder, and what its scans have found."""

    def __init__(self, spark, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, str]] = []  # documents' batches in a level, and its table
        self.scans: list[str] = []

    def _level(self, path: str) -> DataFrame:
        entries = self.spark.read.schema(SCAN).parquet(path).where("use IN ('level', 'both')")
        return entries.select("head", "strings", "doc_id", "start", "number")

    def _drop_level(self, path: str) -> None:
        """Delete a level's entries, which this index has written; findings stay."""
        files, place = _fs_path(self.spark, f"{path}/use=level")
        files.delete(place, True)

    def _merge(self) -> None:
        """Merge the last two levels while they are of equal size."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            path = f"{self.folder}/level-{len(self.scans)}-{2 * size}"
            rows = self._level(a).unionByName(self._level(b))
            rows.repartition("head").sortWithinPartitions("head").write.parquet(f"{path}/use=level")
            self.levels.append((2 * size, path))
            self._drop_level(a)
            self._drop_level(b)

    def add(self, docs: DataFrame, last: bool = False) -> None:
        """Scan a batch against the index and make it a level; its documents come after all earlier ones.

        After the ``last`` batch nothing is scanned any more, so only findings are kept.
        """
        self._merge()
        entries = docs.mapInArrow(_entries, ENTRY).withColumn("new", F.lit(True))
        for _, level in self.levels:
            entries = entries.unionByName(self._level(level).withColumns({"known": F.lit(False), "new": F.lit(False)}))
        same = Window.partitionBy("head", "strings").orderBy("doc_id", "start")
        alike = Window.partitionBy("head")
        listed, found = F.col("new") & F.col("first"), F.col("several") | F.col("new") & ~F.col("first")
        scanned = entries.withColumns({
            "first": (F.rank().over(same) == 1) & ~F.col("known"),
            "several": F.min("strings").over(alike) != F.max("strings").over(alike),
        }).withColumn("use", F.when(found, F.when(listed & ~F.lit(last), "both").otherwise("found")).when(listed & ~F.lit(last), "level"))
        path = f"{self.folder}/scan-{len(self.scans)}"
        self.scans.append(path)
        kept = scanned.where("use IS NOT NULL").drop("known")
        if last:
            kept = kept.withColumns({"head": F.lit(0).cast("long"), "strings": F.lit(0).cast("long")})  # of use to levels only
        kept.sortWithinPartitions("use", "head").write.partitionBy("use").parquet(path)
        if last:
            for _, level in self.levels:
                self._drop_level(level)
        else:
            self.levels.append((1, path))
        release_shuffles(self.spark)

    def repeats(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``start`` and ``number`` of starts of repeated strings, in all documents added."""
        found = reduce(DataFrame.union, [self.spark.read.schema(SCAN).parquet(p).where("use <> 'level'").select(*FOUND) for p in self.scans])
        sure = found.where("new AND NOT first").select("doc_id", "start", "number")
        unsure = found.where("first AND several").select("doc_id", "start", "number").distinct()
        runs = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
        strings = docs.join(runs, "doc_id").mapInArrow(_strings, "string long, doc_id long, start int, known boolean")
        rank = F.rank().over(Window.partitionBy("string").orderBy("doc_id", "start"))
        path = f"{self.folder}/repeats-{len(self.scans)}"
        sure.union(strings.withColumn("rank", rank).where("rank > 1 OR known").select("doc_id", "start", F.lit(1))).write.parquet(path)
        return self.spark.read.parquet(path)


RESULT = StructType([StructField(n, LongType()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [StructField("kept", StringType()), StructField("kept_sha256", StringType())])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated strings out of each text."""
    for batch in batches:
        rows = []
        for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("own_id", "text", "runs"))):
            data = text.encode()
            change = np.zeros(len(data) + 1, np.int64)
            if runs:
                starts, numbers = (np.array([r[k] for r in runs]) for k in ("start", "number"))
                np.add.at(change, np.minimum(starts, len(data)), 1)
                np.add.at(change, np.minimum(starts + numbers + LENGTH - 1, len(data)), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc, len(data), int(gone.sum()), spans, kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
        if rows:
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RESULT.names)


def remove_repeats(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Each document without its repeated passages: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` text and its digest.

    Documents are added to the index in order of ``doc_id``, in ``batches`` of about equal
    size; from three on, levels merge. A null text counts as empty. Documents without id come before all others.
    Repeated rows (same id and text) aren't repeats of each other. A cut within a
    character leaves a replacement mark in ``kept``; the digest is of the exact bytes.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    order = F.coalesce("doc_id", -F.abs(F.xxhash64(text) / 2).cast("long") - (1 << 61))
    keyed = docs.select(order.alias("doc_id"), text.alias("text"))
    cuts = docs.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    index = SuffixLevels(spark, work_folder(spark, "suffixes"))
    bounds = [-float("inf"), *sorted(set(cuts)), float("inf")]
    for low, high in zip(bounds, bounds[1:]):
        index.add(keyed.where((F.col("doc_id") > low) & (F.col("doc_id") <= high)), last=high == bounds[-1])
        release_shuffles(spark)
    found = index.repeats(keyed)
    release_shuffles(spark)
    runs = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
    whole = docs.select(F.col("doc_id").alias("own_id"), order.alias("doc_id"), text.alias("text"))
    return whole.join(runs, "doc_id", "left").mapInArrow(_without, RESULT)


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
