"""Reports and batch scoring over customers, scoring requests and scorer replies.

Keys are compared exactly: case and trailing spaces make different customers.
"Latest per user" results use ``max_by`` over a struct ordering key, a partial
aggregate, so a user with very many requests or replies is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.functions.credit import credit_grade, credit_score, income_bonus, keyed_draw
from ovenbird.functions.timetext import utc_date
from ovenbird.operators.scoring import (formula_scorer, score_customers, score_with_model,
                                        split_by_contract)
from ovenbird.operators.validation import (coerce_requests, rejected_request_batches,
                                           require_rows, validate_replies, validate_requests)
from ovenbird.session import work_folder
from ovenbird.sources.tables import load_table, read_table, table_path

DEFAULT_SEED = 42
KEY_COLUMN = "user_id"


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "customers")


# -- scoring expressions over stored customers ------------------------------------

def income_bonus_report(customers: DataFrame) -> DataFrame:
    return customers.select("user_id", "income", income_bonus("income").alias("income_bonus"))


def credit_score_report(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    draw = keyed_draw("user_id", seed)
    return customers.select("user_id", draw.alias("draw"),
                            credit_score(F.col("income"), draw).alias("credit_score"))


def credit_grade_report(customers: DataFrame) -> DataFrame:
    return customers.select("user_id", "credit_score",
                            credit_grade("credit_score").alias("computed_grade"))


def rescore_all(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """New score and grade for every customer from stored income, beside the old ones."""
    score = credit_score(F.col("income"), keyed_draw("user_id", seed))
    return (customers.select("user_id", F.col("credit_score").alias("old_score"),
                             F.col("grade").alias("old_grade"), score.alias("credit_score"))
            .withColumn("grade", credit_grade("credit_score")))


# -- pending customers ------------------------------------------------------------

def pending_customers(customers: DataFrame) -> DataFrame:
    """Customers awaiting a score (NULL credit_score), with the fields the scorer needs."""
    return customers.where(F.col("credit_score").isNull()).select("user_id", "income", "loan_amt")


def pending_or_fail(customers: DataFrame) -> DataFrame:
    """Pending customers, or an error before anything downstream writes."""
    return require_rows(pending_customers(customers), "no customer is pending a credit score")


def score_pending(customers: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(scores, rejected) for pending customers; rejected rows miss income or loan_amt."""
    pending = pending_customers(customers)
    _, rejected = split_by_contract(pending)
    return score_customers(pending, seed), rejected


# -- customer table checks ------------------------------------------------------------

def grade_distribution(customers: DataFrame) -> DataFrame:
    """Per stored grade (NULL included, no trimming): rows, scored rows and score range."""
    return customers.groupBy("grade").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("credit_score").alias("scored"),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"))


def stale_grades(customers: DataFrame) -> DataFrame:
    """Customers whose stored grade differs from the grade their stored score implies."""
    expected = credit_grade("credit_score")
    return (customers.select("user_id", "credit_score", "grade", expected.alias("expected_grade"))
            .where(~F.col("grade").eqNullSafe(F.col("expected_grade"))))


def key_conflicts(customers: DataFrame) -> DataFrame:
    """Keys that collide once trimmed of spaces and upper-cased, as some databases compare."""
    folded = customers.select(F.upper(F.trim("user_id")).alias("folded_key"), "user_id")
    shared = (folded.groupBy("folded_key").agg(F.count(F.lit(1)).alias("members"))
              .where(F.col("members") > 1))
    return folded.join(shared, "folded_key").select("folded_key", "user_id", "members")


# -- requests and replies ---------------------------------------------------------------

def latest_request_per_user(requests: DataFrame) -> DataFrame:
    """Per user, the latest valid request by (received_at, batch_id, request_id)."""
    valid = coerce_requests(requests).where("valid")
    order = F.struct("received_at", "batch_id", "request_id")
    payload = F.struct("request_id", "batch_id", "received_at", "income", "loan_amt")
    return (valid.groupBy("user_id")
            .agg(F.max_by(payload, order).alias("r"), F.count(F.lit(1)).alias("requests"))
            .select("user_id", "r.request_id", "r.batch_id", "r.received_at", "r.income",
                    "r.loan_amt", "requests"))


def valid_replies(replies: DataFrame) -> DataFrame:
    """Distinct (batch_id, reply_no) replies with user_id, credit_score and grade present."""
    return (replies.where(F.col("user_id").isNotNull() & F.col("credit_score").isNotNull()
                          & F.col("grade").isNotNull())
            .distinct())   # repeated deliveries are exact copies


def latest_reply_per_user(replies: DataFrame) -> DataFrame:
    """Per user, the latest valid reply by (received_at, batch_id, reply_no)."""
    order = F.struct("received_at", "batch_id", "reply_no")
    payload = F.struct("batch_id", "reply_no", "received_at", "credit_score", "grade")
    return (valid_replies(replies).groupBy("user_id")
            .agg(F.max_by(payload, order).alias("r"), F.count(F.lit(1)).alias("replies"))
            .select("user_id", "r.batch_id", "r.reply_no", "r.received_at", "r.credit_score",
                    "r.grade", "replies"))


def resent_requests(requests: DataFrame) -> DataFrame:
    """Bodies (exact text) sent in two or more requests."""
    return (requests.groupBy("body")
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.min("request_id").alias("first_request_id"),
                 F.max("request_id").alias("last_request_id"),
                 F.count_distinct("batch_id").alias("batches"))
            .where(F.col("sends") > 1))


def reply_reconciliation(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """Pending customers against valid replies: answered, unanswered, scored again, unknown."""
    named = valid_replies(replies).groupBy("user_id").agg(F.count(F.lit(1)).alias("replies"))
    known = customers.select("user_id", F.col("credit_score").isNull().alias("pending"),
                             F.lit(True).alias("known"))
    both = known.join(named, "user_id", "full_outer").where(
        F.coalesce(F.col("pending"), F.lit(False)) | F.col("replies").isNotNull())
    state = (F.when(F.col("known").isNull(), F.lit("unknown_user"))
             .when(F.col("pending") & F.col("replies").isNotNull(), F.lit("answered"))
             .when(F.col("pending"), F.lit("unanswered"))
             .otherwise(F.lit("scored_again")))
    return both.select("user_id", state.alias("state"),
                       F.coalesce(F.col("replies"), F.lit(0)).cast("long").alias("replies"))


def reply_score_drift(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """Per known customer with a valid reply: the latest reply's score against the stored one."""
    latest = latest_reply_per_user(replies).select(
        KEY_COLUMN, F.col("credit_score").alias("reply_score"), F.col("grade").alias("reply_grade"))
    both = customers.select(KEY_COLUMN, F.col("credit_score").alias("stored_score"),
                            F.col("grade").alias("stored_grade")).join(latest, KEY_COLUMN)
    return both.withColumn("score_change", F.col("reply_score") - F.col("stored_score"))


def pending_backlog(customers: DataFrame) -> DataFrame:
    """Pending customers per creation day (UTC), split by whether they can be scored."""
    pending = customers.where(F.col("credit_score").isNull())
    scorable = F.col("income").isNotNull() & F.col("loan_amt").isNotNull()
    return pending.groupBy(utc_date("created_at").alias("created_on")).agg(
        F.count(F.lit(1)).alias("pending"),
        F.sum(F.when(scorable, 1).otherwise(0)).cast("long").alias("scorable"),
        F.sum(F.when(scorable, 0).otherwise(1)).cast("long").alias("missing_fields"))


def score_checked_requests(checked: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Score whole request batches, given their requests as :func:`coerce_requests` returns them.

    Returns ``(scores, rejected)``: one score per request of every batch whose
    requests are all valid, and one row per rejected batch with its reasons.  Both read
    ``checked``, so callers that use both should store or persist it first.
    """
    rejected = rejected_request_batches(checked)
    accepted = checked.where("batch_id IS NOT NULL").join(rejected, "batch_id", "left_anti")
    score = credit_score(F.col("income"), keyed_draw("user_id", seed))
    scores = (accepted.select("request_id", "batch_id", "user_id", score.alias("credit_score"))
              .withColumn("grade", credit_grade("credit_score")))
    return scores, rejected


def score_request_batches(requests: DataFrame,
                          seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Check and score request batches as the scoring service would."""
    return score_checked_requests(
        coerce_requests(requests.select("request_id", "batch_id", "body")).drop("body"), seed)


# -- (spark, tables_dir) entry points ---------------------------------------------------

def income_bonus_from_tables(spark, tables_dir):
    return income_bonus_report(_customers(spark, tables_dir))


def credit_score_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    return credit_score_report(_customers(spark, tables_dir), seed)


def credit_grade_from_tables(spark, tables_dir):
    return credit_grade_report(_customers(spark, tables_dir))


def credit_rescore_all_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    return rescore_all(_customers(spark, tables_dir), seed)


def pending_customers_from_tables(spark, tables_dir):
    return pending_customers(_customers(spark, tables_dir))


def empty_guard_from_tables(spark, tables_dir):
    return pending_or_fail(_customers(spark, tables_dir))


def customer_grade_distribution_from_tables(spark, tables_dir):
    return grade_distribution(_customers(spark, tables_dir))


def stale_grade_check_from_tables(spark, tables_dir):
    return stale_grades(_customers(spark, tables_dir))


def customer_key_conflicts_from_tables(spark, tables_dir):
    return key_conflicts(_customers(spark, tables_dir))


def score_customers_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    scores, rejected = score_pending(_customers(spark, tables_dir), seed)
    rejected.write.parquet(work_folder(spark, "rejected-customers"))
    return scores


def score_with_model_from_tables(spark, tables_dir, seed=DEFAULT_SEED, chunk_size=1000):
    """Pending customers scored by a pluggable scorer (here the formula scorer)."""
    pending = pending_customers(_customers(spark, tables_dir))
    return score_with_model(pending, formula_scorer(seed), chunk_size)


def table_scan_from_tables(spark, tables_dir):
    return read_table(spark, table_path(tables_dir, "customers"))


def validate_requests_from_tables(spark, tables_dir):
    return validate_requests(load_table(spark, tables_dir, "score_requests"))


def validate_replies_from_tables(spark, tables_dir):
    return validate_replies(load_table(spark, tables_dir, "score_replies"))


def latest_request_per_user_from_tables(spark, tables_dir):
    return latest_request_per_user(load_table(spark, tables_dir, "score_requests"))


def latest_reply_per_user_from_tables(spark, tables_dir):
    return latest_reply_per_user(load_table(spark, tables_dir, "score_replies"))


def resent_requests_from_tables(spark, tables_dir):
    return resent_requests(load_table(spark, tables_dir, "score_requests"))


def reply_reconciliation_from_tables(spark, tables_dir):
    return reply_reconciliation(_customers(spark, tables_dir),
                                load_table(spark, tables_dir, "score_replies"))


def score_request_batch_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    requests = load_table(spark, tables_dir, "score_requests").select("request_id", "batch_id", "body")
    folder = work_folder(spark, "checked-requests")
    coerce_requests(requests).drop("body").write.parquet(folder)   # bodies are parsed once
    scores, rejected = score_checked_requests(spark.read.parquet(folder), seed)
    rejected.write.parquet(work_folder(spark, "rejected-batches"))
    return scores


def reply_score_drift_from_tables(spark, tables_dir):
    return reply_score_drift(_customers(spark, tables_dir),
                             load_table(spark, tables_dir, "score_replies"))


def pending_backlog_from_tables(spark, tables_dir):
    return pending_backlog(_customers(spark, tables_dir))
