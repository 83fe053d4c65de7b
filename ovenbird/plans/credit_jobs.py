"""Credit table jobs: refresh pending scores, reload, apply replies, insert applicants.

Every job reads the customer table at ``source`` and publishes the new table at
``target`` (by default ``source`` itself).  Replacements are written to a new
folder and swapped in only after the write has committed, so a failed run never
loses the table; inserts into ``source`` itself are appends.  A job that has
nothing to change writes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbird.functions.credit import credit_grade, credit_score, keyed_draw
from ovenbird.operators.mutations import KeyConflictError, insert_unique, update_by_key
from ovenbird.operators.scoring import score_customers, split_by_contract
from ovenbird.operators.validation import (ContractError, EmptyBatchError, coerce_requests,
                                           rejected_request_batches, validate_requests)
from ovenbird.plans.credit_reports import DEFAULT_SEED, pending_customers, valid_replies
from ovenbird.schemas import CUSTOMER_COLUMNS, CUSTOMERS
from ovenbird.session import ensure_checkpoint_dir, work_folder
from ovenbird.sources.tables import (append_rows, conform, ensure_table, load_table,
                                     replace_table, table_path)

KEY = "user_id"
SCORE_COLUMNS = ["credit_score", "grade"]
# Load time used when a job is run without one, so that results are reproducible.
DEFAULT_LOADED_AT = datetime(2026, 5, 5, 0, 0, 0, tzinfo=timezone.utc)
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _publish(new_table: DataFrame, target: str) -> DataFrame:
    replace_table(new_table.select(*CUSTOMER_COLUMNS), target)
    return new_table.sparkSession.read.parquet(target)


def reload_rows(applicants: DataFrame, loaded_at: datetime) -> DataFrame:
    """Applicant rows (user_id, income, loan_amt) as fresh, pending customer rows."""
    return conform(applicants.select(KEY, "income", "loan_amt"), CUSTOMERS,
                   defaults={"created_at": F.lit(loaded_at).cast("timestamp")})


def refresh_scores(spark: SparkSession, source: str, target: str | None = None,
                   seed: int = DEFAULT_SEED, reload: DataFrame | None = None,
                   quarantine: str | None = None,
                   loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Score every pending customer and write score and grade back by key.

    With ``reload`` (rows of user_id, income, loan_amt) the table is first emptied
    and reloaded with those rows, all pending.  Pending rows missing income or
    loan_amt fail the request contract: they are written to ``quarantine`` (when
    given) and left unchanged.  Without any scorable row and without a reload,
    nothing is written.  Returns the resulting table.
    """
    target = target or source
    ensure_table(spark, source, CUSTOMERS)
    current = reload_rows(reload, loaded_at) if reload is not None else spark.read.parquet(source)
    pending = pending_customers(current)
    valid, rejected = split_by_contract(pending)
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    if reload is None and valid.isEmpty():
        return spark.read.parquet(source)
    scores = score_customers(valid, seed)
    return _publish(update_by_key(current, scores, KEY, SCORE_COLUMNS), target)


def truncate_reload(spark: SparkSession, source: str, applicants: DataFrame,
                    target: str | None = None,
                    loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Empty the table, keeping its definition, and load ``applicants`` as pending rows."""
    target = target or source
    ensure_table(spark, source, CUSTOMERS)
    return _publish(reload_rows(applicants, loaded_at), target)


def apply_updates(spark: SparkSession, source: str, updates: DataFrame,
                  target: str | None = None) -> DataFrame:
    """Set credit_score and grade of customers named in ``updates`` (one row per key)."""
    current = spark.read.parquet(source)
    return _publish(update_by_key(current, updates, KEY, SCORE_COLUMNS), target or source)


def reply_batch_updates(replies: DataFrame, batch_id: int) -> DataFrame:
    """Updates from one reply batch: complete replies, the higher reply_no winning per user."""
    batch = valid_replies(replies.where(F.col("batch_id") == batch_id))
    return (batch.groupBy(KEY)
            .agg(F.max_by(F.struct("credit_score", "grade"), F.col("reply_no")).alias("r"))
            .select(KEY, "r.credit_score", "r.grade"))


def apply_reply_batch(spark: SparkSession, source: str, replies: DataFrame, batch_id: int,
                      target: str | None = None) -> DataFrame:
    """Apply one reply batch by key, or raise :class:`ContractError` and change nothing.

    The batch fails when any of its replies gives a customer a score that does not fit
    INT, also one that a later reply for the same customer would replace.
    """
    batch = valid_replies(replies.where(F.col("batch_id") == batch_id))
    beyond = batch.where(~F.col("credit_score").between(_INT_MIN, _INT_MAX))
    known = spark.read.parquet(source).select(KEY)
    first = beyond.join(known, KEY, "left_semi").limit(1).collect()
    if first:
        raise ContractError(f"reply batch {batch_id} fails: score {first[0].credit_score} of "
                            f"{first[0].user_id!r} does not fit INT")
    updates = reply_batch_updates(replies, batch_id).where(
        F.col("credit_score").between(_INT_MIN, _INT_MAX))
    return apply_updates(spark, source, updates, target)


def latest_valid_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winners, invalid): each user's latest valid reply, and the invalid replies.

    Valid: user_id, credit_score and grade present and the score fits INT;
    values are otherwise taken as given.  Order: (received_at, batch_id, reply_no).
    """
    distinct = replies.distinct()   # repeated deliveries are exact copies
    ok = (F.col(KEY).isNotNull() & F.col("grade").isNotNull()
          & F.col("credit_score").between(_INT_MIN, _INT_MAX))
    ok = F.coalesce(ok, F.lit(False))
    order = F.struct("received_at", "batch_id", "reply_no")
    winners = (distinct.where(ok).groupBy(KEY)
               .agg(F.max_by(F.struct("credit_score", "grade"), order).alias("r"))
               .select(KEY, F.col("r.credit_score").cast("int").alias("credit_score"),
                       "r.grade"))
    return winners, distinct.where(~ok)


def apply_replies(spark: SparkSession, source: str, replies: DataFrame,
                  target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Apply each user's latest valid reply to known customers (not an upsert).

    Invalid replies go to ``quarantine`` when given.  Fails with
    :class:`EmptyBatchError` before writing when no reply is valid.
    """
    winners, invalid = latest_valid_replies(replies)
    if quarantine:
        invalid.write.mode("overwrite").parquet(quarantine)
    if winners.isEmpty():
        raise EmptyBatchError("no valid scorer reply to apply")
    return apply_updates(spark, source, winners, target)


def scored_request_rows(checked: DataFrame, seed: int, loaded_at: datetime) -> DataFrame:
    """Customer rows for validated requests: score and grade set, income and loan NULL."""
    score = credit_score(F.col("income"), keyed_draw(KEY, seed))
    scored = checked.select(KEY, score.alias("credit_score"))
    return conform(scored.withColumn("grade", credit_grade("credit_score")), CUSTOMERS,
                   defaults={"created_at": F.lit(loaded_at).cast("timestamp")})


def _publish_insert(spark: SparkSession, source: str, new_rows: DataFrame,
                    target: str) -> DataFrame:
    if target == source:
        append_rows(new_rows.select(*CUSTOMER_COLUMNS), source)
        return spark.read.parquet(source)
    return _publish(spark.read.parquet(source).unionByName(new_rows), target)


def insert_request_batch(spark: SparkSession, source: str, requests: DataFrame, batch_id: int,
                         target: str | None = None, seed: int = DEFAULT_SEED,
                         loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Insert the requests of one batch as scored customers under a unique key.

    An invalid request or a score that does not fit INT raises :class:`ContractError`, a
    repeated or existing key :class:`KeyConflictError`; the table is then left unchanged.
    Returns the resulting table.
    """
    target = target or source
    ensure_table(spark, source, CUSTOMERS)
    checked = validate_requests(requests.where(F.col("batch_id") == batch_id), on_error="fail")
    new_rows = scored_request_rows(checked, seed, loaded_at)
    unscored = new_rows.where("credit_score IS NULL").limit(1).collect()
    if unscored:
        raise ContractError(f"request batch {batch_id} fails: the score of "
                            f"{unscored[0].user_id!r} does not fit INT")
    current = spark.read.parquet(source)
    insert_unique(current, new_rows, KEY)   # raises before any write on conflict
    return _publish_insert(spark, source, new_rows, target)


def _settle_in_order(pairs: pd.DataFrame) -> pd.DataFrame:
    """Batches accepted one after another; users with ``taken`` set are in the table from their batch on."""
    users: set[str] = set()
    accepted = []
    for batch, rows in pairs.groupby("batch_id", sort=True):
        if rows["taken"].any():
            users.update(rows["user_id"])
        elif users.isdisjoint(rows["user_id"]):
            users.update(rows["user_id"])
            accepted.append(batch)
    return pd.DataFrame({"batch_id": pd.Series(accepted, dtype="int64")})


def accepted_insert_batches(current: DataFrame, checked: DataFrame,
                            in_one_pass: int = 500_000) -> DataFrame:
    """Batch ids accepted when request batches are inserted one by one in batch order.

    A batch is rejected when any request is invalid, a user repeats within it, or
    a user already exists in ``current`` or was inserted by an earlier accepted
    batch.  Rather than a driver loop over every batch, batches are settled in
    rounds: an undecided batch is accepted when none of its users appears in an
    earlier batch still in play, and rejected when one of its users was accepted
    earlier.  In practice a round settles almost all of them.  What is left may form
    long chains, each batch waiting for the one before; once it is small enough for one
    task (``in_one_pass`` pairs of batch and user), it is settled there in batch order.
    """
    spark = checked.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = checked.select("batch_id", KEY, "batch_valid")
    repeated = (pairs.groupBy("batch_id", KEY).count().where(F.col("count") > 1)
                .select("batch_id"))
    existing = pairs.join(current.select(KEY), KEY, "left_semi").select("batch_id")
    undecided = (pairs.where("batch_valid").select("batch_id", KEY)
                 .join(repeated.unionByName(existing).distinct(), "batch_id", "left_anti")
                 .checkpoint())
    accepted = spark.createDataFrame([], "batch_id BIGINT, user_id STRING")
    while left := undecided.count():
        if left <= in_one_pass:
            # At most one accepted batch holds a user, so these are no more than the pairs left.
            taken = accepted.join(undecided.select(KEY).distinct(), KEY, "left_semi")
            pairs = (undecided.select("batch_id", KEY, F.lit(False).alias("taken"))
                     .unionByName(taken.select("batch_id", KEY, F.lit(True).alias("taken"))))
            rest = pairs.groupBy().applyInPandas(_settle_in_order, "batch_id long")
            return accepted.select("batch_id").distinct().unionByName(rest)
        first = (undecided.unionByName(accepted).groupBy(KEY)
                 .agg(F.min("batch_id").alias("first_batch")))
        clear = (undecided.join(first, KEY)
                 .groupBy("batch_id").agg(F.bool_and(F.col("first_batch") == F.col("batch_id"))
                                          .alias("clear"))
                 .where("clear").select("batch_id"))
        blocked = (undecided.alias("u").join(accepted.alias("a"), KEY)
                   .where(F.col("a.batch_id") < F.col("u.batch_id"))
                   .select(F.col("u.batch_id").alias("batch_id")).distinct())
        settled = clear.unionByName(blocked).distinct()
        accepted = accepted.unionByName(undecided.join(clear, "batch_id", "left_semi")).checkpoint()
        undecided = undecided.join(settled, "batch_id", "left_anti").checkpoint()
    return accepted.select("batch_id").distinct()


def insert_batches(spark: SparkSession, source: str, requests: DataFrame,
                   target: str | None = None, seed: int = DEFAULT_SEED,
                   loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Run the insert job for every request batch in ascending batch_id.

    Each batch is all or nothing (see :func:`accepted_insert_batches`); the rows
    of all accepted batches are published in one write.  Returns the final table.
    """
    target = target or source
    ensure_table(spark, source, CUSTOMERS)
    current = spark.read.parquet(source)
    checked = validate_requests(requests)
    accepted = accepted_insert_batches(current, checked)
    rows = checked.join(accepted, "batch_id", "left_semi")
    return _publish_insert(spark, source, scored_request_rows(rows, seed, loaded_at), target)


def accepted_requests(spark: SparkSession, requests: DataFrame,
                      rejected: str | None = None) -> DataFrame:
    """The requests of all batches in which every request is valid and its numbers fit INT.

    Bodies are parsed once, into a table in the work folder.  ``rejected`` names a folder
    for the rejected batches and their reasons.
    """
    out_of_range = F.filter(
        F.array(*[F.when(~F.col(c).between(_INT_MIN, _INT_MAX), F.lit(c))
                  for c in ("income", "loan_amt")]), lambda name: name.isNotNull())
    folder = work_folder(spark, "checked-requests")
    (coerce_requests(requests.select("request_id", "batch_id", "received_at", "body")).drop("body")
     .withColumn("errors", F.concat("errors", out_of_range))
     .withColumn("valid", F.size("errors") == 0).write.parquet(folder))
    checked = spark.read.parquet(folder)
    refused = rejected_request_batches(checked)
    if rejected:
        refused.write.mode("overwrite").parquet(rejected)
    return checked.join(refused, "batch_id", "left_anti")


def upsert_requests(spark: SparkSession, source: str, requests: DataFrame,
                    target: str | None = None, seed: int = DEFAULT_SEED,
                    rejected: str | None = None,
                    loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Score each user's latest accepted request, and update or insert the customer.

    One full outer join gives the new table, which is published in one write.  Known
    customers keep their creation time, so applying the same requests again changes nothing.
    """
    ensure_table(spark, source, CUSTOMERS)
    order = F.struct("received_at", "batch_id", "request_id")
    latest = (accepted_requests(spark, requests, rejected).groupBy(KEY)
              .agg(F.max_by(F.struct("income", "loan_amt"), order).alias("r"))
              .select(KEY, "r.income", "r.loan_amt"))
    scored = (latest.withColumn("credit_score", credit_score(F.col("income"), keyed_draw(KEY, seed)))
              .withColumn("grade", credit_grade("credit_score"))
              .withColumn("created_at", F.lit(loaded_at).cast("timestamp")))
    new = scored.select(KEY, F.struct(*[c for c in CUSTOMER_COLUMNS if c != KEY]).alias("new"))
    joined = spark.read.parquet(source).withColumn("known", F.lit(True)).join(new, KEY, "full_outer")
    changed = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
               for c in ("income", "loan_amt", *SCORE_COLUMNS)]
    created = F.when(F.col("known"), F.col("created_at")).otherwise(F.col("new.created_at"))
    return _publish(conform(joined.select(KEY, *changed, created.alias("created_at")), CUSTOMERS),
                    target or source)


def renew_scores(spark: SparkSession, source: str, replies: DataFrame,
                 target: str | None = None, seed: int = DEFAULT_SEED, period_days: int = 14,
                 at: datetime | None = None, quarantine: str | None = None) -> DataFrame:
    """Apply the replies received by ``at``, then score customers without a score or with an old one.

    A score dates from the reply that set it, else from the customer's creation, and is due
    for renewal after ``period_days``.  ``at`` defaults to the last reply's time.  Customers
    that are due but lack income or loan amount keep their values and go to ``quarantine``.
    """
    now = (F.lit(at).cast("timestamp") if at is not None
           else F.lit(replies.agg(F.max("received_at")).first()[0]).cast("timestamp"))
    fits = F.col("credit_score").between(_INT_MIN, _INT_MAX) & (F.col("received_at") <= now)
    order = F.struct("received_at", "batch_id", "reply_no")
    answers = (valid_replies(replies).where(fits).groupBy(KEY)
               .agg(F.max_by(F.struct("credit_score", "grade", "received_at"), order).alias("reply")))
    joined = spark.read.parquet(source).join(answers, KEY, "left")
    answered = F.col("reply").isNotNull()
    dated = joined.select(
        KEY, "income", "loan_amt", "created_at",
        F.when(answered, F.col("reply.credit_score").cast("int")).otherwise(F.col("credit_score"))
        .alias("credit_score"),
        F.when(answered, F.col("reply.grade")).otherwise(F.col("grade")).alias("grade"),
        F.when(answered, F.col("reply.received_at")).otherwise(F.col("created_at")).alias("dated"))
    old = F.coalesce(F.col("dated") <= now - F.make_dt_interval(F.lit(period_days)), F.lit(True))
    due = F.col("credit_score").isNull() | old
    complete = F.col("income").isNotNull() & F.col("loan_amt").isNotNull()
    if quarantine:
        dated.where(due & ~complete).drop("dated").write.mode("overwrite").parquet(quarantine)
    score = credit_score(F.col("income"), keyed_draw(KEY, seed))
    renewed = dated.withColumn("new_score", F.when(due & complete, score))
    fresh = F.col("new_score").isNotNull()
    return _publish(renewed.select(
        KEY, "income", "loan_amt",
        F.coalesce("new_score", "credit_score").alias("credit_score"),
        F.when(fresh, credit_grade("new_score")).otherwise(F.col("grade")).alias("grade"),
        "created_at"), target or source)


# -- (spark, tables_dir) entry points: results go to a new table under the checkpoint folder

def _source(tables_dir):
    return table_path(tables_dir, "customers")


def credit_refresh_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    return refresh_scores(spark, _source(tables_dir), work_folder(spark, "customers"), seed,
                          quarantine=work_folder(spark, "quarantine"))


def credit_reload_refresh_from_tables(spark, tables_dir, seed=DEFAULT_SEED,
                                      loaded_at=DEFAULT_LOADED_AT):
    applicants = load_table(spark, tables_dir, "customers").select(KEY, "income", "loan_amt")
    return refresh_scores(spark, _source(tables_dir), work_folder(spark, "customers"), seed,
                          reload=applicants, loaded_at=loaded_at)


def truncate_reload_from_tables(spark, tables_dir, loaded_at=DEFAULT_LOADED_AT):
    """Reload the table with its pending applicants only."""
    applicants = pending_customers(load_table(spark, tables_dir, "customers"))
    return truncate_reload(spark, _source(tables_dir), applicants,
                           work_folder(spark, "customers"), loaded_at)


def keyed_update_from_tables(spark, tables_dir, batch_id=None):
    """Apply one reply batch (by default the latest) by key; if it fails the table is unchanged."""
    replies = load_table(spark, tables_dir, "score_replies")
    if batch_id is None:
        batch_id = replies.agg(F.max("batch_id")).first()[0]
    try:
        return apply_reply_batch(spark, _source(tables_dir), replies, batch_id,
                                 work_folder(spark, "customers"))
    except ContractError:
        return load_table(spark, tables_dir, "customers")


def credit_apply_replies_from_tables(spark, tables_dir):
    return apply_replies(spark, _source(tables_dir), load_table(spark, tables_dir, "score_replies"),
                         work_folder(spark, "customers"), work_folder(spark, "quarantine"))


def insert_unique_from_tables(spark, tables_dir, batch_id=None, seed=DEFAULT_SEED,
                              loaded_at=DEFAULT_LOADED_AT):
    """Insert one request batch (by default the latest); if it fails the table is unchanged."""
    requests = load_table(spark, tables_dir, "score_requests")
    if batch_id is None:
        batch_id = requests.agg(F.max("batch_id")).first()[0]
    try:
        return insert_request_batch(spark, _source(tables_dir), requests, batch_id,
                                    work_folder(spark, "customers"), seed, loaded_at)
    except (ContractError, KeyConflictError):
        return load_table(spark, tables_dir, "customers")


def credit_insert_from_tables(spark, tables_dir, seed=DEFAULT_SEED, loaded_at=DEFAULT_LOADED_AT):
    return insert_batches(spark, _source(tables_dir), load_table(spark, tables_dir, "score_requests"),
                          work_folder(spark, "customers"), seed, loaded_at)


def credit_request_upsert_from_tables(spark, tables_dir, seed=DEFAULT_SEED,
                                      loaded_at=DEFAULT_LOADED_AT):
    return upsert_requests(spark, _source(tables_dir), load_table(spark, tables_dir, "score_requests"),
                           work_folder(spark, "customers"), seed, work_folder(spark, "rejected"),
                           loaded_at)


def credit_renewal_from_tables(spark, tables_dir, seed=DEFAULT_SEED):
    return renew_scores(spark, _source(tables_dir), load_table(spark, tables_dir, "score_replies"),
                        work_folder(spark, "customers"), seed,
                        quarantine=work_folder(spark, "quarantine"))
