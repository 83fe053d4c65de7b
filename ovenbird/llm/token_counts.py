"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes (documents added, removed or counted anew) is summed into signed
differences, which are stored under the batch's name. Totals are the sums over all
batches. A batch is stored once, whole or not at all, so a job that is restarted or run
twice counts nothing twice.
"""

from __future__ import annotations

import base64
import os
import uuid
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ovenbird.llm.batches import map_texts
from ovenbird.session import work_folder
from ovenbird.sources.tables import _rename, path_exists

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")
#: Characters of a document's text that are counted before the whole text is there.
DRAFT_CHARS = 200


@lru_cache(2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, ranks_path: str | None = None, tokenizer: str = RANKS_FILE) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` of every whole text; null and empty texts have none.

    ``ranks_path`` defaults to RANKS_FILE in the folder that TOKENIZER_DIR names on the executors.
    """

    def prepare():
        encoding = _encoding(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        return lambda texts: [pa.array([len(encoding.encode_ordinary(t)) for t in texts], pa.int64())]

    counted = map_texts(docs, ["doc_id", "source", "lang"], [StructField("n_tokens", LongType())], prepare)
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the counted documents."""
    return counts.select(*GROUP, F.lit(1).cast("long").alias("n_docs"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take the documents, counted so before, away again."""
    return inserted(counts).select(*GROUP, (-F.col("n_docs")).alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace old counts by new ones, also where source, language or tokenizer changed."""
    return deleted(before).unionByName(inserted(after))


def commit_changes(changes: DataFrame, rollup: str, batch: str) -> None:
    """Store the summed differences of one batch; a batch that is stored already stays as it is.

    The batch is written beside the others and appears in the totals by one rename, so a
    commit that fails leaves them as they were and can be repeated.
    """
    spark, place = changes.sparkSession, f"{rollup}/batch={batch}"
    if path_exists(spark, place):
        return
    sums = changes.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    unfinished = f"{rollup}/_{batch}-{uuid.uuid4().hex[:12]}"
    sums.where("n_docs <> 0 OR n_tokens <> 0").write.parquet(unfinished)
    _rename(spark, unfinished, place)


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens of every source, language and tokenizer, over all batches; null is a group of its own."""
    totals = spark.read.parquet(rollup).groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_docs <> 0 OR n_tokens <> 0")


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all documents, kept up to date while some of them change.

    Documents labelled as of low quality are first added with the start of their text only,
    and counted anew when the whole text is there. Those labelled toxic are taken out, and
    added again after review.
    """
    folder = work_folder(spark, "token-counts")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    drafts, toxic = (labels.where(f).select("doc_id") for f in ("quality = 0", "toxic = 1"))
    count_tokens(docs).write.parquet(f"{folder}/counts")
    # Counts are joined rather than documents, so that no texts are shuffled.
    count_tokens(docs.withColumn("text", F.substring("text", 1, DRAFT_CHARS))).write.parquet(f"{folder}/starts")
    counts = spark.read.parquet(f"{folder}/counts")
    first = spark.read.parquet(f"{folder}/starts").join(drafts, "doc_id", "left_semi")
    reviewed = counts.join(toxic, "doc_id", "left_semi")
    changes = {
        "load": inserted(counts.join(drafts, "doc_id", "left_anti").unionByName(first)),
        "whole-texts": revised(first, counts.join(drafts, "doc_id", "left_semi")),
        "taken-out": deleted(reviewed),
        "added-again": inserted(reviewed),
    }
    for batch, rows in changes.items():
        commit_changes(rows, f"{folder}/rollup", batch)
    return token_totals(spark, f"{folder}/rollup")
