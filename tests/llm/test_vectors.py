"""Operators on vectors against comparisons of all pairs, with missing, repeated and malformed vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenbird.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, number string, list int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: copies, scaled and turned copies, ties, and rows that can't be compared."""
    rng = np.random.default_rng(3)
    found = []
    for group in range(40):
        centre = rng.standard_normal(16)
        for copy in range(1 if group % 3 else 12):
            noise = rng.standard_normal(16) * rng.choice([0, 0.05, 0.2, 0.35])
            found.append((rng.choice([1, 2]) * (centre + noise) / 4, group % 4))
    found = [(i, [float(np.float32(x)) for x in v], int(label), "taken", 1) for i, (v, label) in enumerate(found)]
    found.append((900, found[0][1], found[0][2], None, None))
    found.append((901, found[0][1], 3 - found[0][2], None, None))
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    found += [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*found, (1100, found[1][1], None, None, None), (None, found[1][1], 0, None, None)]


def comparable(rows):
    return [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def test_near_duplicates(spark, rows):
    good = [r for r in comparable(rows) if any(r[1])]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    least = np.array([r[0] for r in good])
    for _ in good:
        least = np.where(linked, least, 1 << 40).min(1)
    want = {r[0]: (int(n) - 1, int(c), bool(r[0] == c)) for r, n, c in zip(good, linked.sum(1), least)}
    want |= {r[0]: (0, r[0], True) for r in rows if r[0] not in want}
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert sum(n for n, _, _ in want.values()) > 500
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_long_lists_are_compared_in_blocks(spark, rows, monkeypatch):
    vectors = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, near_vectors.near_duplicates(vectors.where("vec_id >= 0")).collect()))
    monkeypatch.setattr(near_vectors, "LIST_BLOCK", 5)
    assert sorted(map(tuple, near_vectors.near_duplicates(vectors.where("vec_id >= 0")).collect())) == whole


def test_pairs_at_the_limit_meet_often_enough():
    """The share of random pairs at the limit that are found, from directions drawn anew."""
    tail, directions, window = near_vectors.search_plan(100_000, 1e9, 0.93)
    rng = np.random.default_rng(4)
    a, b = rng.standard_normal((2, 2000, 24))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1)[:, None]
    drawn = rng.standard_normal((24, directions))
    x, y = a @ drawn, b @ drawn
    met = (np.minimum(np.abs(x), np.abs(y)) > tail) & (x * y > 0) & (np.abs(x - y) <= window)
    assert (met.sum(1) >= near_vectors.needed_meetings()).mean() > 0.985


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicates(none).count() == 0
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 47), (130, 65, 101), (0, 40, 40)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-(1 << 28), 1 << 28, shape[:2]), rng.integers(-99, 99, shape[1:])
    assert (hard_negatives.product(a, b) == a @ b).all()


@pytest.mark.parametrize("block", [16, 8192])
def test_hard_negatives(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    good = comparable(rows)
    whole = {r[0]: [int(np.floor(8 * x)) for x in r[1]] for r in good}
    label = {r[0]: r[2] for r in good}
    want = []
    for anchor in (i for i in whole if i % 3 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[anchor])) for i, v in whole.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if label[i] == label[anchor]][:4]:
            high = score[positive]
            inside = [i for i in best if label[i] != label[anchor] and 50 * high <= 100 * score[i] <= 100 * high]
            want += [(anchor, positive, rank + 1, i, high, score[i]) for rank, i in enumerate(inside[:3])]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, positives=4, negatives=3, percent=50, scale=8)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)
