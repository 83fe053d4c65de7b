"""Batch scoring of applicants.

:func:`score_customers` is the built-in formula scorer, one projection with no
Python and no shuffle.  :func:`score_with_model` sends bounded chunks of records
to any scorer callable (records in, records out) from the executors through
``mapInPandas``, checks the replies against the response contract and
materialises them once, so a random or remote scorer is never asked twice for
the same rows by later steps.
"""

from __future__ import annotations

import hashlib
import json
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as FutureTimeout

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenbird.functions.credit import credit_grade, credit_score, keyed_draw
from ovenbird.operators.identity import with_identity
from ovenbird.operators.validation import ContractError
from ovenbird.schemas import SCORE_RESPONSE
from ovenbird.session import ensure_checkpoint_dir
from ovenbird.sources.tables import list_names, path_exists, replace_table

Scorer = Callable[[list[dict]], list[dict]]


def request_is_complete(df: DataFrame) -> F.Column:
    """The request contract on table rows: user_id, income and loan_amt all present."""
    return (F.col("user_id").isNotNull() & F.col("income").isNotNull()
            & F.col("loan_amt").isNotNull())


def split_by_contract(applicants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) applicants; rejected rows carry user_id and the missing fields."""
    valid = applicants.where(request_is_complete(applicants))
    rejected = applicants.where(~request_is_complete(applicants)).select(
        "user_id",
        F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                           for c in ("user_id", "income", "loan_amt")]),
                 lambda x: x.isNotNull()).alias("errors"))
    return valid, rejected


def score_customers(applicants: DataFrame, seed: int | str = 42) -> DataFrame:
    """One (user_id, credit_score, grade) per valid applicant row; loan_amt is unused."""
    valid, _ = split_by_contract(applicants)
    score = credit_score(F.col("income"), keyed_draw(F.col("user_id"), seed))
    scored = valid.select("user_id", score.alias("credit_score"))
    return scored.withColumn("grade", credit_grade("credit_score"))


def formula_scorer(seed: int | str = 42) -> Scorer:
    """A plain-Python twin of the formula scorer, usable as a pluggable scorer."""

    def score(records: list[dict]) -> list[dict]:
        out = []
        for r in records:
            digest = hashlib.md5(f"{seed}:{r['user_id']}".encode()).hexdigest()
            draw = 300 + int(digest[:8], 16) % 301
            value = min(draw + (int(r["income"]) // 1000) * 10, 990)
            grade = "A" if value >= 800 else "B" if value >= 600 else "C"
            out.append({"user_id": r["user_id"], "credit_score": value, "grade": grade})
        return out
    return score


def _call_in_chunks(scorer: Scorer, chunk_size: int, timeout: float | None):
    def call(records: list[dict]) -> list[dict]:
        if timeout is None:
            return scorer(records)
        pool = ThreadPoolExecutor(max_workers=1)
        future = pool.submit(scorer, records)
        try:
            return future.result(timeout=timeout)
        except FutureTimeout as exc:
            if future.done():          # the scorer itself raised a time-out
                raise
            raise TimeoutError(f"scorer gave no answer within {timeout} s") from exc
        finally:
            pool.shutdown(wait=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), chunk_size):
                records = pdf.iloc[start:start + chunk_size].to_dict("records")
                replies = call(records)
                if len(replies) != len(records):
                    raise ContractError(
                        f"scorer returned {len(replies)} replies for {len(records)} records")
                frame = pd.DataFrame(replies, columns=["user_id", "credit_score", "grade"])
                bad = frame[frame.isna().any(axis=1)]
                if len(bad):
                    raise ContractError(f"scorer reply misses a required field: "
                                        f"{bad.iloc[0].to_dict()}")
                frame["credit_score"] = frame["credit_score"].astype("int64")
                yield frame
    return run


def score_with_model(applicants: DataFrame, scorer: Scorer, chunk_size: int = 1000,
                     timeout: float | None = 120.0) -> DataFrame:
    """Score valid applicants with ``scorer``, called on at most ``chunk_size`` records.

    Each call must answer within ``timeout`` seconds.  Replies are validated (all
    three fields present, one reply per record) and checkpointed once under the
    session's checkpoint folder, so the scorer's answers are fixed before anything
    downstream reads them.  Scorer errors and time-outs propagate and fail the job.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    valid, _ = split_by_contract(applicants)
    records = valid.select("user_id", F.col("income").cast("long"),
                           F.col("loan_amt").cast("long"))
    reply_schema = T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("credit_score", T.LongType()),
        T.StructField("grade", T.StringType()),
    ])
    spark = applicants.sparkSession
    ensure_checkpoint_dir(spark)
    replies = records.mapInPandas(_call_in_chunks(scorer, chunk_size, timeout), reply_schema)
    typed = replies.select("user_id", F.col("credit_score").try_cast("int").alias("credit_score"),
                           "grade")
    return typed.checkpoint(eager=True).select(*[f.name for f in SCORE_RESPONSE.fields])


def score_with_record(applicants: DataFrame, scorer: Scorer, record: str, chunk_size: int = 1000,
                      chunks_at_once: int = 256, timeout: float | None = 120.0) -> DataFrame:
    """Like :func:`score_with_model`, with every answer kept under the folder ``record``.

    Applicants are cut into numbered chunks, which are stored first, and each chunk is a
    task of its own, so a task that is repeated asks for no other chunk again.  Answers
    are published for ``chunks_at_once`` chunks at a time; a call with the same ``record``
    after a failure goes on behind them and does not look at ``applicants`` again.
    """
    spark = applicants.sparkSession
    chunks, answers = f"{record}/chunks", f"{record}/answers"
    if not path_exists(spark, chunks):
        valid, _ = split_by_contract(applicants)
        placed = with_identity(valid.select("user_id", F.col("income").cast("long"),
                                            F.col("loan_amt").cast("long")), id_column="place")
        number = F.floor((F.col("place") - 1) / chunk_size).alias("chunk")
        replace_table(placed.select(number, "user_id", "income", "loan_amt"), chunks)
    stored = spark.read.parquet(chunks)
    total = (stored.agg(F.max("chunk")).first()[0] or 0) + 1
    done = max([int(name.partition("-")[2]) for name in list_names(spark, answers)
                if name[0].isdigit()], default=0)
    schema = "user_id string, credit_score long, grade string"
    for first in range(done, total, chunks_at_once):
        end = min(first + chunks_at_once, total)
        part = stored.where(F.col("chunk").between(first, end - 1)).repartitionById(
            end - first, (F.col("chunk") - first).cast("int")).drop("chunk")
        replies = part.mapInPandas(_call_in_chunks(scorer, chunk_size, timeout), schema)
        replace_table(replies.withColumn("credit_score", F.col("credit_score").try_cast("int")),
                      f"{answers}/{first:012d}-{end:012d}")
    return spark.read.schema(SCORE_RESPONSE).parquet(f"{answers}/[0-9]*")


def http_scorer(url: str, timeout: float = 30.0) -> Scorer:
    """A scorer that POSTs a JSON list of records to ``url`` and returns its JSON list.

    The call times out after ``timeout`` seconds and any non-2xx status raises,
    so a failing service fails the job instead of being logged and ignored.
    """

    def score(records: list[dict]) -> list[dict]:
        payload = json.dumps(records, default=int).encode("utf-8")
        req = urllib.request.Request(url, data=payload, method="POST",
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if not 200 <= resp.status < 300:
                raise RuntimeError(f"scorer at {url} answered HTTP {resp.status}")
            return json.loads(resp.read().decode("utf-8"))
    return score
