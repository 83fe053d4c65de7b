"""Request and reply contracts."""

from __future__ import annotations

import datetime as dt

import pytest

from ovenbird.operators.validation import (ContractError, EmptyBatchError, require_rows,
                                           validate_replies, validate_requests)

T0 = dt.datetime(2026, 4, 5, 5, 0, tzinfo=dt.timezone.utc)

# Bodies made up for the test, covering each coercion rule.
BODIES = [
    (1, 1, '{"user_id": "C1", "income": 5000, "loan_amt": 2000}', [], 5000, 2000),
    (2, 1, '{"user_id": "C2", "income": 5000.0, "loan_amt": "5000"}', [], 5000, 5000),
    (3, 1, '{"loan_amt": "5000.0", "income": -1500, "user_id": "C3", "channel": "web"}', [], -1500, 5000),
    (4, 2, '{"user_id": "C4", "income": 5000.5, "loan_amt": 1}', ["income"], None, 1),
    (5, 2, '{"user_id": 10228, "income": 1, "loan_amt": "abc"}', ["user_id", "loan_amt"], 1, None),
    (6, 3, '{"user_id": "C6", "income": null}', ["income", "loan_amt"], None, None),
    (7, 3, '{"user_id": "C7", "income": 1, "loan_amt": 2', ["body"], None, None),
    (8, 4, '[1, 2]', ["body"], None, None),
    (9, 4, '{"user_id": "C9", "income": true, "loan_amt": 99999999999999999999}', ["income", "loan_amt"], None, None),
]


@pytest.fixture()
def requests(spark):
    rows = [(rid, b, T0, body) for rid, b, body, *_ in BODIES]
    return spark.createDataFrame(rows, "request_id long, batch_id long, received_at timestamp, body string")


def test_request_coercion_and_errors(requests):
    got = {r.request_id: r for r in validate_requests(requests).collect()}
    for rid, batch, _, errors, income, loan in BODIES:
        row = got[rid]
        assert list(row.errors) == errors, rid
        assert (row.income, row.loan_amt) == (income, loan), rid
        assert row.valid == (not errors)
    assert got[1].batch_valid and got[3].batch_valid
    assert not got[4].batch_valid and not got[7].batch_valid


def test_fail_mode_names_first_invalid_batch(requests):
    with pytest.raises(ContractError, match="batch 2"):
        validate_requests(requests, on_error="fail")


def test_replies_counted_once_and_flagged(spark):
    rows = [(1, 1, "C1", 700, "B"), (1, 1, "C1", 700, "B"), (1, 2, None, 500, "C"),
            (2, 1, "C2", 1200, " A"), (2, 2, "C3", None, None)]
    df = spark.createDataFrame(rows, "batch_id long, reply_no int, user_id string, credit_score long, grade string")
    got = {(r.batch_id, r.reply_no): r for r in validate_replies(df).collect()}
    assert len(got) == 4
    assert list(got[(1, 2)].errors) == ["user_id"] and not got[(1, 1)].batch_valid
    assert got[(2, 1)].valid and list(got[(2, 2)].errors) == ["credit_score", "grade"]


def test_require_rows_raises_on_empty(spark):
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(EmptyBatchError, match="nothing"):
        require_rows(empty, "nothing is pending")
    one = spark.createDataFrame([(1,)], "x int")
    assert require_rows(one, "x").count() == 1
