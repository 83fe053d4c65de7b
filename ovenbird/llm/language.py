"""Tell the language of texts by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, by the forward
algorithm; a text's is the product over its words. The piece probabilities are fitted by
expectation maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ovenbird.llm.batches import map_texts
from ovenbird.llm.pieces import codec, default_model

#: Longest run of letters taken as one word, in bytes; longer ones go on as further words, whole characters each.
LONGEST_WORD = 48
#: Keeps products of probabilities in range; it cancels out between languages.
SCALE = 12.0
LEAST = 1e-300
SCORED_TOGETHER = 1 << 17
UNDETERMINED = "und"
#: ASCII letters in lower case; other ASCII characters separate words.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Lattice:
    """All pieces found in a row of texts, arranged for the forward and backward sums."""

    def __init__(self, texts: list[str], model_path: str) -> None:
        tool = codec(model_path)
        rows = [b" " + t.lower().encode().translate(FOLDED) for t in texts]
        data = np.frombuffer(b"".join([*rows, b" "]), np.uint8)
        self.size = len(data) - 1
        blank = data == 0x20
        unused = blank[:-1] & blank[1:]  # a blank belongs to the word after it
        depth = self._depths(data[:-1], blank[:-1])
        used = np.flatnonzero(~unused)
        order = used[np.argsort(depth[used].astype(np.uint8), kind="stable")]
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, np.int64)
        self.levels = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.ends = np.flatnonzero(np.append(depth[1:] == 0, True) & ~unused)
        self.text_of = np.searchsorted(np.cumsum([len(r) for r in rows]), self.ends, side="right")
        single = tool.token.take(tool.step.take(256 + data[:-1].astype(np.int32)))
        self.single = np.where(single >= 0, single, tool.byte_ids[data[:-1]])
        self.longer = self._longer_pieces(tool, data[:-1], depth)

    @staticmethod
    def _depths(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """How many bytes of its word stand before each byte."""
        places = np.arange(len(data), dtype=np.int32)
        depth = places - np.maximum.accumulate(np.where(begins, places, 0))
        character = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, places, 0))
        part = depth[character] // (LONGEST_WORD - 3)
        begins = begins | (np.diff(part, prepend=0) != 0)
        return places - np.maximum.accumulate(np.where(begins, places, 0))

    def _longer_pieces(self, tool, data: np.ndarray, depth: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each depth, the pieces of two bytes and more that end there: their length, last bytes and ids."""
        found: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in self.levels]
        at, node, length = np.arange(len(data)), np.ones(len(data), np.int32), 0
        while len(at):
            node = tool.step.take(node * 256 + data[at])
            length += 1
            alive = (node > 0) & (depth[at] >= length - 1)  # within one word
            at, node = at[alive], node[alive]
            if length > 1:
                piece = tool.token.take(node)
                whole = np.flatnonzero(piece >= 0)
                whole = whole[np.argsort(depth[at[whole]].astype(np.uint8), kind="stable")]
                ends, piece = at[whole], piece[whole]
                bounds = np.flatnonzero(np.diff(depth[ends], prepend=-1, append=-1)) if len(ends) else []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    found[depth[ends[a]]].append((length, ends[a:b], piece[a:b]))
            onward = at + 1 < len(data)
            at, node = at[onward] + 1, node[onward]
        return found

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """[i, k]: the summed probability, in language k, of the part of its word up to byte i."""
        total = np.zeros((self.size, chances.shape[1]))
        for depth, level in enumerate(self.levels):
            for length, at, piece in [(1, level, self.single[level]), *self.longer[depth]]:
                part = chances.take(piece, axis=0)
                if length <= depth:
                    part *= total.take(at - length, axis=0)
                total[at] += part
        return total

    def expected(self, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the texts, given one language's chances."""
        before = self.forward(chances[:, None])[:, 0]
        after, counts = np.zeros(len(before)), np.zeros(len(chances))
        after[self.ends] = 1 / np.maximum(before[self.ends], LEAST)
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            for length, at, piece in [(1, level, self.single[level]), *self.longer[depth]]:
                onward = chances[piece] * after[at]
                if length <= depth:
                    after[at - length] += onward
                    onward = onward * before[at - length]
                counts += np.bincount(piece, onward, len(counts))
        return counts


@dataclass
class LanguageModel:
    """Languages, the logarithms of their shares, and the chance of every piece in each."""

    languages: list[str]
    shares: np.ndarray
    chances: np.ndarray
    model_path: str | None = None

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability among those known."""
        scores, group, held = [np.zeros((0, len(self.languages)))], [], 0
        for at, text in enumerate(texts):
            group.append(text)
            held += len(text)
            if held >= SCORED_TOGETHER or at == len(texts) - 1:
                scores.append(self._scores(group))
                group, held = [], 0
        scores = np.concatenate(scores)
        known = np.array([bool(self.languages) and any(c.isalpha() for c in t) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = scores.argmax(1)
        sure = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, sure, 0.0)

    def _scores(self, texts: list[str]) -> np.ndarray:
        scores = np.tile(self.shares, (len(texts), 1))
        if self.languages:
            lattice = Lattice(texts, self.model_path or default_model())
            words = np.log(np.maximum(lattice.forward(self.chances)[lattice.ends], LEAST))
            for k in range(len(self.languages)):
                scores[:, k] += np.bincount(lattice.text_of, words[:, k], len(texts))
        return scores


def train_languages(samples: dict[str, list[str]], shares: dict[str, float], model_path: str | None = None, rounds: int = 4) -> LanguageModel:
    """Fit each language's piece chances to its texts; pieces that it lacks keep a small chance."""
    path, languages = model_path or default_model(), sorted(samples)
    number = len(codec(path).pieces)
    chances = np.zeros((number, len(languages)))
    for k, name in enumerate(languages):
        now = np.full(number, SCALE / 500)
        lattices = [Lattice(samples[name][i : i + 50], path) for i in range(0, len(samples[name]), 50)]
        for _ in range(rounds):
            counts = sum(x.expected(now) for x in lattices) + 0.02
            now = counts / counts.sum() * SCALE
        chances[:, k] = now
    return LanguageModel(languages, np.log([shares[n] for n in languages]) if languages else np.zeros(0), chances, model_path)


def held_out(doc_id: Column) -> Column:
    """Marks the third of all documents whose language is kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_languages(docs: DataFrame, per_language: int = 250, model_path: str | None = None) -> LanguageModel:
    """Learn from about ``per_language`` documents of every language, chosen by a hash of the id; held-out ones are left out."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((1, 0)), model_path)
    share = F.create_map(*(x for name, n in counts.items() for x in (F.lit(name), F.lit(per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < F.element_at(share, F.col("lang"))
    samples: dict[str, list[str]] = {name: [] for name in counts}
    for row in sorted(usable.where(drawn).select("lang", "text").collect()):
        samples[row["lang"]].append(row["text"])
    samples = {name: texts for name, texts in samples.items() if texts}
    total = sum(counts[n] for n in samples)
    return train_languages(samples, {n: counts[n] / total for n in samples}, model_path)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``lang_pred`` and its ``score`` (0 to 1) for every whole text.

    A null text, one without letters, and any text if no language was learned, gets
    ``und`` with score 0.
    """

    def prepare():
        def compute(texts: list[str]) -> list[pa.Array]:
            names, scores = model.predict(texts)
            return [pa.array(names, pa.string()), pa.array(scores)]

        return compute

    return map_texts(docs, keep, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], prepare)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
