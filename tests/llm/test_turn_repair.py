"""Repair of conversations against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from ovenbird.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
BLANK = " \t\n\x0b\f\r"


def all_repairs(turns):
    """Cost, audit and turns of every way to edit the turns, with up to two insertions at each place."""
    seen, choices = set(), []
    inserted = [[(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]]
    for role, text in turns:
        rest = text.rstrip(BLANK)
        options = [(3, "D", [])]
        if rest and (role, text) not in seen:
            cut = rest[-1] not in ".!?"
            options += [(cut, "K", [(role, text)]), *((2 + cut, "R", [(r, text)]) for r in ("user", "assistant"))]
        seen.add((role, text))
        choices += [*inserted, options]
    for chosen in product(*choices, *inserted):
        out = [turn for _, _, turns in chosen for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            yield sum(c for c, _, _ in chosen), "".join(a for _, a, _ in chosen), out


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", " ", "Yes."]
    return {i: [(rng.choice(["user", "assistant", "assistant", "system", "", "tool"]), rng.choice(texts)) for _ in range(i % 4)] for i in range(120)}


@pytest.mark.parametrize("piece", [2, 4096])
def test_cheapest_repair(spark, conversations, monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    rows = [(i, 2 * n, role, text, "taken", 7) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(7).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*conversations, None, 1]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        cost, audit, repaired = min(all_repairs(turns))
        assert (got[i].cost, got[i].audit) == (cost, audit)
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert got[i].gaps == max(len(turns) - 1, 0)


def test_faults_of_odd_turns(spark):
    rows = [(1, None, "user", "Hi.", "", 0), (1, None, "user", "Hi.", "", 0), (1, 5, None, None, "", 0), (1, 9, "assistant", "w" * 100_000, "", 0), (None, 1, "user", "Hi.", "", 0)]
    summary, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    (row,) = summary.collect()
    assert tuple(row) == (1, 3, 1, 1, 1, 3, 7, "KDDK")
    kept = repaired.where("edit <> 'D'").orderBy("first", "number").collect()
    assert [(r.turn, r.role, len(r.text)) for r in kept] == [(None, "user", 3), (9, "assistant", 100_000)]


def test_a_long_conversation_is_cut_into_pieces(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n}.", "", 0) for n in range(10_000) if n != 5000]
    summary, repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    (row,) = summary.collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 2, "K" * 5000 + "I" + "K" * 4999)
    assert repaired.select("first").distinct().count() > 1


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(none, none).count() == 0
