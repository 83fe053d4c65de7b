"""Prepare a corpus for training: judge, de-duplicate, clean, mix and tokenize documents.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.llm.mixing import mix_sources
from ovenbird.llm.overlap_join import overlap_components
from ovenbird.llm.pieces import encode_and_decode
from ovenbird.llm.quality import fit_quality, score_quality
from ovenbird.llm.secrets import mask_secrets
from ovenbird.session import work_folder


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to documents whose further columns bear names that can't clash with its own."""
    names = {c: f"_given_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "source")}
    return step(docs.withColumnsRenamed(names)).select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a network, trained on the labelled ones, holds to be of low quality."""
    network = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _beside(docs, lambda given: score_quality(given, network, tuple(given.columns)).where("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word sequences, keep the one with the smallest id.

    Documents without words are no copies of anything; they all stay, as do rows without
    id. Of rows with equal id and text one stays.
    """
    groups = overlap_components(docs, percent=80, width=5)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    # The join has put rows of one id together already, so that the texts aren't shuffled again.
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    return mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    each_copy = F.explode(F.sequence(F.lit(1), "copies"))
    return _beside(docs, lambda given: mix_sources(given).where("copies > 0").withColumn("copy", each_copy))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document; its text is what they decode to."""
    encoded = encode_and_decode(docs, keep=("doc_id", "lang", "source"))
    return encoded.select("doc_id", "lang", "source", F.col("decoded").alias("text"), "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_credentials),
    ("mixture", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared work folder, and return the last one's result."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
