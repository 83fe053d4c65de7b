"""Text operators against brute force, round trips and held-out accuracy, on small made-up tables."""

from __future__ import annotations

import hashlib
import json
import base64
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ovenbird.llm import fingerprints, language, mixing, overlap_join, pieces, quality, repeats, secrets, token_counts, top_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, size int"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdeilnorst") for _ in range(RANDOM.randint(2, 8))) for _ in range(300)]


def prose(count: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(count))


LONG = prose(400)
# Made-up texts: missing, empty, copied, nearly copied, without spaces, and very long ones.
TEXTS = [None, "", " \n", "one", "One", LONG, LONG, LONG + " end", prose(60) + LONG[:700], "漢字" * 200, prose(9000), "x" * 5000, "\x00 ▁ é", prose(50), prose(50)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], [None, "b", "a"][i % 3], 0, "taken", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "one", None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_pieces_equal_the_library_and_decode_back(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    rows = docs.select("text").join(pieces.encode_and_decode(docs, keep=("text",)).distinct(), "text").collect()
    assert rows
    for row in rows:
        assert row.token_ids == library.encode(row.text)
        assert row.decoded == library.decode(row.token_ids)
    assert pieces.encode_and_decode(empty).count() == 0


def test_pieces_of_random_text_equal_the_library():
    tool = pieces.codec(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = ["".join(RANDOM.choice("abTHE  \n▁éß漢🙂\x00.,1ing") for _ in range(RANDOM.randint(0, 30))) for _ in range(5000)]
    ids, counts = tool.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(texts)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_overlap_components(unique, empty, percent, width):
    sets = {r.doc_id: shingles(r.text, width) for r in unique.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = overlap_join.overlap_components(unique, percent, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert overlap_join.overlap_components(empty, percent, width).count() == 0


def test_edited_copies_that_quote_common_passages(spark):
    """Every link at the edge of the limit is found, though most texts quote the same passages."""
    rng = random.Random(11)
    quotes, rows = [prose(40) for _ in range(3)], []
    for _ in range(12):
        words = f"{prose(60)} {rng.choice(quotes)} {prose(30)} {rng.choice(quotes)}".split()
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(edited[: len(edited) - rng.randint(0, 12)])))
    sets = [shingles(text, 5) for _, text in rows]
    group = list(range(len(rows)))
    for a in group[:]:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 12 < len(set(group)) < len(rows)
    got = overlap_join.overlap_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


@pytest.mark.parametrize("batches", [1, 4])
def test_repeats_are_removed_to_the_byte(unique, batches):
    seen, want = set(), {}
    for row in sorted(unique.collect()):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            part = data[i : i + repeats.LENGTH]
            if part in seen:
                gone[i : i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[row.doc_id] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeats(unique, batches).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


@pytest.mark.parametrize("percent", [50, 30])
def test_sets_of_very_different_size_are_linked(spark, percent):
    words = [f"w{i}" for i in range(100)]
    rows = [(n, " ".join(f"{n}{w}" for w in words)) for n in range(100, 200, 10)]
    rows += [(n + 1, " ".join(f"{n}{w}" for w in words[: percent + i])) for i, (n, _) in enumerate(rows)]
    got = overlap_join.overlap_components(spark.createDataFrame(rows, "doc_id long, text string"), percent, 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {n: n // 10 * 10 for n, _ in rows}


def test_repeats_of_repeated_and_missing_rows(docs, empty):
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(empty).count() == 0


def test_top_scores(spark):
    rows = [(i, [RANDOM.uniform(-1, 1) for _ in range(8)]) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 90)]  # many ties
    odd = [(100, None), (120, [1.0, None]), (140, [float("nan")] * 8), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in rows}
    want = []
    for q in whole:
        if q % 20 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_scores.top_scores(table, F.col("vec_id") % 20 == 0).collect())) == sorted(want)
    assert top_scores.top_scores(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_fingerprints(unique, docs, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(unique).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1 and rows[13].near_next < 0.1 < rows[13].near_edited < 0.9
    a, b = (fingerprints.fingerprints([t])[0] for t in (LONG, TEXTS[10]))
    both = fingerprints.fingerprints([LONG + " " + TEXTS[10]])[0]
    assert len(np.setxor1d(fingerprints.merged(a, b), both)) <= 4  # sequences across the seam
    assert fingerprints.containment(a, both) > 0.9
    assert fingerprints.compare_with_edits(docs).count() == docs.count()
    assert fingerprints.compare_with_edits(empty).count() == 0


# Made-up credentials, none of them real.
KEY = base64.b64encode(bytes([0x30, 22, 2, 1, 0, 4, 17]) + b"k" * 17).decode()
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub": 1}', b"signature"))


def test_secrets(docs, empty):
    text = f'é token = "abcdefghijkl" token: short AKIAABCDEFGHIJKLMN 0123456789abcdef {TOKEN} eyJhbGci.x.y ' + "é"
    kinds = [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)]
    assert kinds == [("assign", 'token = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef"), ("signed", TOKEN)]
    assert secrets.is_key(base64.b64decode(KEY)) and not secrets.is_key(base64.b64decode(KEY)[:-1])
    assert secrets.masked("a token=abcdefghijkl b") == f"a {secrets.MASK} b"
    assert secrets.mask_secrets(docs).columns == docs.columns
    assert secrets.find_secrets(docs).count() == docs.count() and secrets.find_secrets(empty).count() == 0


def der(tag: int, *parts: bytes) -> bytes:
    data = b"".join(parts)
    return bytes([tag, 0x82]) + len(data).to_bytes(2) + data


# Made up for the test: keys of the right structure around meaningless numbers.
NUMBERS = random.Random(5).randbytes(300)
PRIVATE = der(0x30, b"\x02\x01\x00", der(2, b"\x01" + NUMBERS), der(2, b"\x01" + NUMBERS[:150]))
OPENSSH = secrets.OPENSSH + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4) + b"".join(len(x).to_bytes(4) + x for x in (NUMBERS[:51], NUMBERS))
PUBLIC = der(0x30, der(0x30, b"\x06\x01\x2a"), der(3, b"\x00" + NUMBERS))


def wrapped(data: str, between: str, width: int = 64) -> str:
    return between.join(data[i : i + width] for i in range(0, len(data), width))


@pytest.mark.parametrize("key", [PRIVATE, OPENSSH])
@pytest.mark.parametrize("between", ["\n", "\r\n    ", "\\n", "\\\\n", "\\r\\n", " "])
def test_keys_over_real_and_escaped_line_breaks(key, between):
    body = wrapped(base64.b64encode(key).decode(), between, 70)
    block = f"-----BEGIN PRIVATE KEY-----{between}{body}{between}-----END PRIVATE KEY-----"
    for secret in (block, body):
        for before, after in (('{"private": "', '"}'), (f"Key:{between}", f"{between}and more words follow"), ("", "")):
            text = before + secret + after
            assert [text[a:b] for k, a, b in secrets.secret_spans(text) if k == "key"] == [secret]
            assert secrets.masked(text) == before + secrets.MASK + after


@pytest.mark.parametrize("between", ["", "\n", "\\n"])
def test_keys_in_hex_of_either_case(between):
    for digits in (PRIVATE.hex(), PRIVATE.hex().upper()):
        text = f"key {wrapped(digits, between)}, then"
        assert [text[a:b] for k, a, b in secrets.secret_spans(text) if k == "key"] == [text[4:-6]]
        assert secrets.masked(text) == f"key {secrets.MASK}, then"


def test_wrapped_public_keys_and_cut_keys_stay():
    for data in (PUBLIC, PRIVATE[:-1]):
        text = wrapped(base64.b64encode(data).decode(), "\n")
        assert secrets.masked(text) == text


def test_mixing_meets_its_targets(spark, docs, empty):
    rows = [(i, prose(RANDOM.randint(1, 60)), "abcd"[min(i % 7, 3)]) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) < 0.02 * r.target and r.target <= 2 * r["size"]
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(empty).count() == 0


def test_languages(spark, docs, empty):
    samples = {"aa": ["".join(RANDOM.choices("abcde ", k=300)) for _ in range(20)], "bb": ["".join(RANDOM.choices("vwxyz ", k=300)) for _ in range(20)]}
    model = language.train_languages(samples, {"aa": 0.5, "bb": 0.5})
    assert model.predict(["abcd dcba", "wxyz", "", "12 !"])[0] == ["aa", "bb", "und", "und"]
    assert language.identify_languages(docs, model).count() == docs.count()
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(empty)).collect()} == {"und"}


def test_word_chances_sum_over_all_segmentations():
    tool = pieces.codec(pieces.default_model())
    chances = np.random.default_rng(3).random((len(tool.pieces), 2))
    names = {piece.encode(): i for i, piece in enumerate(tool.pieces) if piece in tool.rank}

    def summed(word: bytes) -> np.ndarray:
        total = [np.ones(2)]
        for end in range(1, len(word) + 1):
            ways = [total[start] * chances[names[word[start:end]]] for start in range(end) if word[start:end] in names]
            if word[end - 1 : end] not in names:
                ways.append(total[end - 1] * chances[tool.byte_ids[word[end - 1]]])
            total.append(sum(ways))
        return total[-1]

    words = ["international", "straße", "responsibilities", "漢字", "q", "información"]
    lattice = language.Lattice([" ".join(words), "", "understanding"], pieces.default_model())
    found = lattice.forward(chances)[lattice.ends]
    expected = [summed(f" {w}".encode()) for w in [*words, "understanding"]]
    assert np.allclose(found, expected)
    assert max(len(n) for n in names) > 12


def test_quality(spark, docs, empty, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels")]
    network = quality.fit_quality(*tables, per_label=300)
    held = tables[1].where(quality.held_out(F.col("doc_id"))).select("doc_id", "quality")
    rows = quality.score_quality(tables[0], network).join(held, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.93 * len(rows)
    assert quality.score_quality(docs, network, tuple(docs.columns)).count() == docs.count()
    assert quality.score_quality(empty, quality.train_network([], [])).count() == 0


def test_token_totals_follow_changes_and_count_a_batch_once(spark, docs, folder):
    counts = token_counts.count_tokens(docs).cache()
    more = counts.withColumn("n_tokens", F.col("n_tokens") + 1)
    token_counts.commit_changes(token_counts.inserted(counts), f"{folder}/r", "a")
    for _ in range(2):
        token_counts.commit_changes(token_counts.revised(counts, more), f"{folder}/r", "b")
    total = token_counts.token_totals(spark, f"{folder}/r").agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    assert tuple(total) == (docs.count(), more.agg(F.sum("n_tokens")).first()[0])
    token_counts.commit_changes(token_counts.deleted(more), f"{folder}/r", "c")
    assert token_counts.token_totals(spark, f"{folder}/r").count() == 0


def test_an_interrupted_commit_leaves_totals_right(spark, docs, folder, monkeypatch):
    changes = token_counts.inserted(token_counts.count_tokens(docs))
    token_counts.commit_changes(changes, f"{folder}/r", "a")
    before = sorted(map(repr, token_counts.token_totals(spark, f"{folder}/r").collect()))

    def fail(*paths):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(token_counts, "_rename", fail)
        token_counts.commit_changes(changes, f"{folder}/r", "a")  # is there already
        with pytest.raises(OSError):
            token_counts.commit_changes(changes, f"{folder}/r", "b")
    assert sorted(map(repr, token_counts.token_totals(spark, f"{folder}/r").collect())) == before
    token_counts.commit_changes(changes, f"{folder}/r", "b")
    totals = token_counts.token_totals(spark, f"{folder}/r")
    assert totals.agg(F.sum("n_docs")).first()[0] == 2 * docs.count()


def test_corpus_totals_cover_every_document(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    counts = token_counts.count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
    expected = counts.groupBy(*token_counts.GROUP).agg(F.count(F.lit(1)), F.sum("n_tokens"))
    totals = token_counts.corpus_token_totals(spark, tables)
    assert sorted(map(repr, map(tuple, totals.collect()))) == sorted(map(repr, map(tuple, expected.collect())))
