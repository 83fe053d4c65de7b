"""Run a function over the texts of a table, Arrow batch by Arrow batch."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text handed over at a time, so that a task's memory doesn't follow the length of its documents.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[list[str]], Sequence[pa.Array]]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about SLICE_BYTES each, of one row at least."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_texts(
    docs: DataFrame, keep: Sequence[str], fields: Sequence[StructField], prepare: Callable[[], TextFunction], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row, followed by ``fields`` computed from its text.

    ``prepare`` runs once per task and returns the function that maps a list of
    texts to one Arrow array per field. A null text counts as empty. A kept column
    with the name of a result (in any case) is replaced by the result.
    """
    taken = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    inner = "_text_"
    while inner in kept:
        inner += "_"
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(text), F.lit("")).alias(inner))
    schema = StructType([source.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for whole in batches:
            for batch in slices(whole):
                compute = compute or prepare()
                results = compute(batch.column(inner).to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *results], schema.names)

    return source.mapInArrow(run, schema)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when its objects for them are collected as garbage, which on a driver with
    free memory may be long after the step. A job of several large steps calls this between them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
