"""Continuous scoring of request batches.

Each request batch arrives whole in one file, so every micro-batch holds whole
request batches and the batch verdict ("any invalid request rejects the batch")
is exact within it.  Scores and rejections of a micro-batch are written to
folders named by its epoch with overwrite, so a replayed epoch replaces its own
output and the result is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ovenbird.operators.validation import coerce_requests
from ovenbird.plans.credit_reports import DEFAULT_SEED, score_checked_requests
from ovenbird.session import work_folder
from ovenbird.streaming.sources import request_stream, table_files

SCORE_COLUMNS = ["request_id", "batch_id", "user_id", "credit_score", "grade"]


def start_request_scoring(requests: DataFrame, output: str, rejected: str, checkpoint: str,
                          seed: int = DEFAULT_SEED, available_now: bool = True) -> StreamingQuery:
    def score_epoch(batch: DataFrame, epoch_id: int) -> None:
        parsed = coerce_requests(batch.select("request_id", "batch_id", "body")).drop("body").persist()
        scores, bad = score_checked_requests(parsed, seed)
        scores.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")
        bad.write.mode("overwrite").parquet(f"{rejected}/epoch={epoch_id}")
        parsed.unpersist()

    writer = (requests.writeStream.foreachBatch(score_epoch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def scored_requests(spark: SparkSession, output: str) -> DataFrame:
    """All scores written so far."""
    return spark.read.parquet(output).select(*SCORE_COLUMNS)


def run_request_scoring(spark: SparkSession, requests: DataFrame, output: str, rejected: str,
                        checkpoint: str, seed: int = DEFAULT_SEED) -> DataFrame:
    start_request_scoring(requests, output, rejected, checkpoint, seed).awaitTermination()
    return scored_requests(spark, output)


def score_request_stream_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    """Score the score_requests table file as a stream until caught up."""
    requests = request_stream(spark, table_files(tables_dir, "score_requests"))
    return run_request_scoring(spark, requests, work_folder(spark, "scores"),
                               work_folder(spark, "rejected-batches"),
                               work_folder(spark, "scores-checkpoint"), seed)
