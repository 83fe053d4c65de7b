"""Fingerprints of documents that tell how much of one is contained in another.

A fingerprint keeps every hash of a five-word sequence below a fixed fraction of the
hash range, so long documents keep more, and documents of very unequal length stay
comparable. A document with few such hashes also keeps its smallest ones. The
fingerprint of several documents together is their hashes' union, thinned the same way.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ovenbird.llm.shingles import shingle_hashes

WORDS = 5
#: Hashes below one part in FRACTION are kept, and the LEAST smallest in any case.
FRACTION, LEAST = 32, 64
LIMIT = np.uint64((1 << 64) // FRACTION)
WHOLE = np.uint64((1 << 64) - 1)


def thinned(hashes: np.ndarray) -> np.ndarray:
    """What a fingerprint keeps of sorted distinct hashes."""
    return hashes[: max(LEAST, int(np.searchsorted(hashes, LIMIT)))]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two documents' sequences together, from their fingerprints."""
    return thinned(np.union1d(a, b))


def _complete_below(kept: np.ndarray) -> np.uint64:
    """Up to here a fingerprint holds every hash of its document."""
    return WHOLE if len(kept) < LEAST else max(LIMIT, kept[-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller document's sequences that the larger has too; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    until = min(_complete_below(a), _complete_below(b))
    a, b = (x[: np.searchsorted(x, until, side="right")] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / max(min(len(a), len(b)), 1)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each whole text; an empty text has an empty one."""
    hashes, counts = shingle_hashes(texts, WORDS)
    return [thinned(x) for x in np.split(hashes, np.cumsum(counts)[:-1])] if len(texts) else []


def as_text(kept: np.ndarray) -> str:
    """A fingerprint in base64, eight bytes a hash."""
    return base64.b64encode(kept.astype("<u8").tobytes()).decode()


def with_successors(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents dealt out by ranges of ``doc_id`` and sorted, each range followed by the first of the next.

    Such extra rows have ``extra`` set; the last range is followed by the first document
    of all. Only one id for each range is gathered on the driver.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(docs.stat.approxQuantile("place", [i / partitions for i in range(1, partitions)], 1 / (4 * partitions)))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="range")
    dealt = ranges.transform(docs.withColumn("at", F.col("place").cast("double"))).drop("at")
    firsts = sorted((r["range"], r["first"]) for r in dealt.groupBy("range").agg(F.min("place").alias("first")).collect())
    after = [(firsts[i - 1][0], place) for i, (_, place) in enumerate(firsts)]
    if not after:
        return dealt.withColumn("extra", F.lit(False))
    # A row for each range at most.
    seams = F.broadcast(docs.sparkSession.createDataFrame(after, "before double, place long"))
    own = F.struct(F.col("range"), F.lit(False).alias("extra"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))))
    rows = dealt.join(seams, "place", "left").withColumn("copy", F.explode(copies)).select("place", "doc_id", "text", "copy.*")
    return rows.repartition(partitions, "range").sortWithinPartitions("range", "extra", "place", "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text, and compare it with both that and the row after it."""
    names = [f.name for f in RESULT]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
        prints = fingerprints(texts)
        changed = fingerprints(edited)
        found = [
            (r[0], len(t), hashlib.sha256(e.encode()).hexdigest(), as_text(p), as_text(c), containment(p, c), containment(p, after))
            for r, t, e, p, c, after in zip(rows, texts, edited, prints, changed, prints[1:])
            if not r[2]
        ]
        return pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], SCHEMA)

    held: list[tuple] = []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("doc_id", "range", "extra", "text")]
        for start in range(0, batch.num_rows, 1000):
            held += zip(*(c[start : start + 1000] for c in columns))
            if len(held) > 1:
                yield compared(held)
                held = held[-1:]


RESULT = [
    StructField("doc_id", LongType()), StructField("n_chars", LongType()), StructField("edited_sha256", StringType()),
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
]
SCHEMA = pa.schema([(f.name, {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}[f.dataType.simpleString()]) for f in RESULT])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, and its likeness to that and to the next document.

    The copy's second half (in code points, rounded down) gives way to the start of the
    next document by ``doc_id``; after the last comes the first. A null text counts as
    empty. Rows with equal ids follow each other by text; rows without id come first.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_successors(docs, max(partitions, 2)).mapInArrow(_compare, StructType(RESULT))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried out on edited copies."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
