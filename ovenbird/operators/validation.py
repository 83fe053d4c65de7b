"""Checks at the scoring boundary: request and reply contracts, and the empty guard.

Request contract: ``user_id`` a JSON string, ``income`` and ``loan_amt`` whole
numbers; other fields are ignored.  Reply contract: ``user_id``, ``credit_score``
and ``grade`` all present.  One invalid record rejects its whole batch.

Each check runs as column expressions plus one aggregate per batch (to spread the
batch verdict back to its rows); a batch's verdict is a small per-batch table,
joined back on ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions import requests as rq


class ContractError(ValueError):
    """Raised in fail mode when a batch breaks its contract."""


class EmptyBatchError(RuntimeError):
    """Raised when a step that must have rows has none."""


def _errors(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check failed, in the listed order."""
    flagged = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def _batch_verdict(df: DataFrame, batch_column: str) -> DataFrame:
    """Per batch: valid when every record is valid (a partial aggregate per batch)."""
    return df.groupBy(batch_column).agg(F.bool_and("valid").alias("batch_valid"))


def _coerced(variant: Column) -> Column:
    """The three request fields of a parsed body (NULL where invalid) and the names of those that fail."""
    is_object = rq.is_object(variant)
    fields = {"user_id": rq.string_field(variant, "user_id"),
              "income": rq.whole_number_field(variant, "income"),
              "loan_amt": rq.whole_number_field(variant, "loan_amt")}
    errors = _errors([(name, value.isNotNull()) for name, value in fields.items()])
    return F.struct(*[F.when(is_object, value).alias(name) for name, value in fields.items()],
                    F.when(is_object, errors).otherwise(F.array(F.lit("body"))).alias("errors"))


def coerce_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Add coerced ``user_id``, ``income``, ``loan_amt`` (NULL where invalid) and ``errors``."""
    # A lambda's variable is evaluated once, where an alias would be parsed anew for each use.
    coerced = F.transform(F.array(rq.parse_body(body)), _coerced)[0]
    return (df.withColumn("_coerced", coerced)
            .select(*df.columns, "_coerced.user_id", "_coerced.income", "_coerced.loan_amt",
                    "_coerced.errors")
            .withColumn("valid", F.size("errors") == 0))


def validate_requests(requests: DataFrame, on_error: str = "flag") -> DataFrame:
    """Check scoring requests against the request contract.

    Returns request_id, batch_id, user_id, income, loan_amt, valid, batch_valid,
    errors.  ``on_error="fail"`` raises :class:`ContractError` naming the first
    invalid batch (smallest batch_id); ``"flag"`` returns the flags.
    """
    checked = coerce_requests(requests.select("request_id", "batch_id", "body"))
    verdict = _batch_verdict(checked, "batch_id")
    out = checked.join(verdict, "batch_id").select(
        "request_id", "batch_id", "user_id", "income", "loan_amt", "valid",
        "batch_valid", "errors")
    if on_error == "fail":
        bad = (out.where(~F.col("valid"))
               .groupBy("batch_id").agg(F.min("request_id").alias("request_id"),
                                        F.first("errors").alias("errors"))
               .orderBy("batch_id").limit(1).collect())
        if bad:
            row = bad[0]
            raise ContractError(f"request batch {row.batch_id} is invalid: request "
                                f"{row.request_id} fails {list(row.errors)}")
    return out


def rejected_request_batches(checked: DataFrame) -> DataFrame:
    """One row per rejected batch: batch_id, invalid requests and the reasons seen."""
    return (checked.where(~F.col("valid"))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("invalid_requests"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors"))))
                 .alias("reasons")))


def validate_replies(replies: DataFrame) -> DataFrame:
    """Check scorer replies against the response contract.

    One row per distinct (batch_id, reply_no) (a repeated delivery counts once);
    values are taken as given, never trimmed or range-checked.
    """
    distinct = replies.distinct()   # repeated deliveries are exact copies
    checked = distinct.select(
        "batch_id", "reply_no", "user_id", "credit_score", "grade",
        _errors([("user_id", F.col("user_id").isNotNull()),
                 ("credit_score", F.col("credit_score").isNotNull()),
                 ("grade", F.col("grade").isNotNull())]).alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)
    verdict = _batch_verdict(checked, "batch_id")
    return checked.join(verdict, "batch_id").select(
        "batch_id", "reply_no", "user_id", "credit_score", "grade", "valid",
        "batch_valid", "errors")


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptyBatchError` when it has no rows.

    Call it before any write, so an empty batch never reaches the target.
    """
    if df.isEmpty():
        raise EmptyBatchError(message)
    return df
