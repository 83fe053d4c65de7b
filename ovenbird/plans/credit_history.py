"""What became of customers' scores and requests over time.

Replies and requests are put in one global order by user and time, so that a user with
very many of them does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.operators.identity import with_identity
from ovenbird.operators.ordering import numbered_within, with_neighbour
from ovenbird.operators.validation import coerce_requests
from ovenbird.plans.credit_reports import valid_replies
from ovenbird.sources.tables import load_table

KEY = "user_id"
REPLY_ORDER = ["received_at", "batch_id", "reply_no"]
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def score_history(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """Every score and grade each customer has had, with the period it was valid in.

    Version 1 is the stored score and grade, valid since ever.  Each valid reply that
    changes either starts the next version; equal ones change nothing.  The versions
    without ``valid_to`` are the customers' present scores.
    """
    fits = F.col("credit_score").between(_INT_MIN, _INT_MAX)
    known = valid_replies(replies).where(fits).join(customers.select(KEY), KEY, "left_semi")
    first = customers.select(KEY, F.lit(None).cast("timestamp").alias("received_at"),
                             F.lit(None).cast("long").alias("batch_id"),
                             F.lit(None).cast("int").alias("reply_no"), "credit_score", "grade")
    given = known.select(KEY, *REPLY_ORDER, F.col("credit_score").cast("int"), "grade")
    placed = with_identity(first.unionByName(given), [KEY, *REPLY_ORDER], id_column="place")
    followed = with_neighbour(placed, KEY, {"credit_score": "old_score", "grade": "old_grade"},
                              offset=-1)
    same = (F.col("credit_score").eqNullSafe(F.col("old_score"))
            & F.col("grade").eqNullSafe(F.col("old_grade")))
    changes = followed.where(~F.col("has_neighbour") | ~same).select(
        KEY, "place", "credit_score", "grade", F.col("received_at").alias("valid_from"))
    versions = numbered_within(changes, KEY, "version").drop("place")
    return with_neighbour(versions, KEY, {"valid_from": "valid_to"}, place="rank").select(
        KEY, F.col("version").cast("int").alias("version"), "credit_score", "grade",
        "valid_from", "valid_to")


def request_turnaround(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each valid request with the first valid reply for its user received at or after it.

    With requests and replies in one order, the reply that follows a request is the one
    whose rank among replies is one more than the number of replies before the request.
    """
    asked = coerce_requests(requests).where("valid").select(
        KEY, "received_at", F.lit(False).alias("is_reply"), F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("int").alias("reply_no"), "request_id",
        F.lit(None).cast("long").alias("credit_score"), F.lit(None).cast("string").alias("grade"))
    answers = valid_replies(replies).select(
        KEY, "received_at", F.lit(True).alias("is_reply"), "batch_id", "reply_no",
        F.lit(None).cast("long").alias("request_id"), "credit_score", "grade")
    order = [KEY, "received_at", "is_reply", "batch_id", "reply_no"]
    placed = with_identity(asked.unionByName(answers), order, id_column="place")
    questions = with_identity(placed.where("NOT is_reply"), id_column="number").select(
        "request_id", KEY, "received_at", (F.col("place") - F.col("number") + 1).alias("rank"))
    ranked = with_identity(placed.where("is_reply"), id_column="rank").select(
        "rank", KEY, F.col("received_at").alias("answered_at"), "credit_score", "grade")
    waited = F.floor((F.unix_micros("answered_at") - F.unix_micros("received_at")) / 1_000_000)
    return questions.join(ranked, ["rank", KEY], "left").select(
        "request_id", KEY, "received_at", "answered_at", waited.alias("wait_seconds"),
        "credit_score", "grade")


def credit_score_history_from_tables(spark, tables_dir):
    return score_history(load_table(spark, tables_dir, "customers"),
                         load_table(spark, tables_dir, "score_replies"))


def request_turnaround_from_tables(spark, tables_dir):
    return request_turnaround(load_table(spark, tables_dir, "score_requests"),
                              load_table(spark, tables_dir, "score_replies"))
