"""The corpus pipeline's stages on a small table with odd rows and columns named like those of the stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = {"score": "a", "predicted": "b", "size": "c", "target": "d", "copies": "e", "source_size": "f", "source_rows": "g", "copy": "h"}
# A made-up credential, to be masked.
SECRET = "password = abcdef123456XYZ"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    first = given.where("length(text) > 500").orderBy("doc_id").first()
    odd = [(10**9, first.text), (10**9 + 1, None), (10**9 + 2, ""), (None, "one two"), (None, "one two"), (10**9 + 3, f"{SECRET} {first.text[:300]}")]
    more = spark.createDataFrame([(i, t, "en", None, 0) for i, t in [*odd, (first.doc_id, first.text)]], given.schema)
    return given.union(more).withColumns({name: F.lit(value) for name, value in EXTRA.items()})


@pytest.mark.parametrize("place", range(len(corpus_pipeline.STAGES)))
def test_stage(spark, data_dir, docs, place):
    name, stage = corpus_pipeline.STAGES[place]
    out = stage(spark, docs, f"{data_dir}/sf0.001")
    rows = out.collect()
    ids = [r.doc_id for r in rows]
    if name == "tokens":
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
        return
    assert out.columns == docs.columns
    assert all(r[c] == value for r in rows for c, value in EXTRA.items())
    if name == "quality":
        assert 0 < len(rows) < docs.count()
    if name == "near-duplicates":
        assert 10**9 not in ids and ids.count(None) == 2 and {10**9 + 1, 10**9 + 2} <= set(ids)
        assert len([i for i in ids if i is not None]) == len({i for i in ids if i is not None})
    if name == "secrets":
        assert len(rows) == docs.count() and not any(SECRET in (r.text or "") for r in rows)
    if name == "mixture":
        assert len(rows) > docs.count()


def test_no_documents(spark, data_dir, docs):
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.where("false"), f"{data_dir}/sf0.001").count() == 0, name
