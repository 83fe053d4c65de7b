"""Judge the quality of documents with a small convolutional network over bytes.

Filters slide over the whole document; their largest responses within overlapping
chunks feed a second layer, whose largest outputs over all chunks give one
probability. Training and scoring are numpy; Spark spreads the scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from ovenbird.llm.batches import map_texts

#: Bytes a filter moves at a time (it spans two such steps), and bytes of half a chunk.
STEP, HALF_CHUNK = 4, 256
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
#: Bytes scored together, so that the work stays in the processor's cache.
SCORED_TOGETHER = 1 << 17
#: A document below this probability is of low quality.
THRESHOLD = 0.3


def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of half a chunk, padded with zeros after each text, and each text's first row."""
    data = [t.encode() for t in texts]
    rows = [(len(d) + STEP) // HALF_CHUNK + 1 for d in data]
    joined = b"".join(d.ljust(n * HALF_CHUNK, b"\0") for d, n in zip(data, rows))
    return np.frombuffer(joined, np.uint8).reshape(-1, HALF_CHUNK), np.cumsum([0, *rows])[:-1]


@dataclass
class ByteNetwork:
    """Weights of the network, by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"bytes": (256, EMBEDDING), "near": (STEP * EMBEDDING, FILTERS), "far": (STEP * EMBEDDING, FILTERS), "filter_bias": (FILTERS,),
                  "chunk": (FILTERS, HIDDEN), "chunk_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        scale = {"bytes": 0.5, "near": 0.2, "far": 0.2, "chunk": 0.25, "out": 0.3}
        return cls({k: (rng.normal(size=s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()})

    def forward(self, rows: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's output for texts laid out as rows."""
        w = self.weights
        steps = w["bytes"][rows.ravel()].reshape(-1, STEP * EMBEDDING)
        responses = steps @ w["near"] + w["filter_bias"]
        responses[:-1] += (steps @ w["far"])[1:]
        last_step = np.append(firsts[1:], len(rows)) * (HALF_CHUNK // STEP) - 1  # all padding: it must not see the next text
        responses[last_step] = -1
        responses = responses.reshape(len(rows), -1, FILTERS)
        halves = np.maximum(responses.max(1), 0)
        ends = np.append(firsts[1:], len(rows)) - 1
        following = np.arange(1, len(rows) + 1)
        following[ends] = ends
        chunks = np.maximum(halves, halves[following])
        hidden = np.maximum(chunks @ w["chunk"] + w["chunk_bias"], 0)
        pooled = np.maximum.reduceat(hidden, firsts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"steps": steps, "responses": responses, "halves": halves, "following": following, "chunks": chunks, "hidden": hidden, "pooled": pooled, "score": score}

    def gradients(self, rows: np.ndarray, firsts: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss by weight."""
        w, x = self.weights, self.forward(rows, firsts)
        error = ((x["score"] - wanted) / len(wanted)).astype(np.float32)
        text_of = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(rows))))
        top = (x["hidden"] == x["pooled"][text_of]) & (x["hidden"] > 0)
        shared = np.maximum(np.add.reduceat(top.astype(np.float32), firsts), 1)
        d_hidden = top * (error[:, None] * w["out"] / shared)[text_of]
        d_chunks = d_hidden @ w["chunk"].T
        own = x["halves"] >= x["halves"][x["following"]]
        d_halves = d_chunks * own
        np.add.at(d_halves, x["following"], d_chunks * ~own)
        d_halves *= x["halves"] > 0
        row, which = np.nonzero(d_halves)
        amount = d_halves[row, which][:, None]
        at = row * (HALF_CHUNK // STEP) + x["responses"].argmax(1)[row, which]
        after = np.minimum(at + 1, len(x["steps"]) - 1)
        grads = {"out": x["pooled"].T @ error, "out_bias": error.sum(keepdims=True), "chunk": x["chunks"].T @ d_hidden, "chunk_bias": d_hidden.sum(0), "filter_bias": d_halves.sum(0), "bytes": np.zeros_like(w["bytes"])}
        groups = rows.reshape(-1, STEP)
        for name, place in (("near", at), ("far", after)):
            grads[name] = np.zeros((FILTERS, STEP * EMBEDDING), np.float32)
            np.add.at(grads[name], which, amount * x["steps"][place])
            grads[name] = grads[name].T
            np.add.at(grads["bytes"], groups[place].ravel(), (amount * w[name].T[which]).reshape(-1, EMBEDDING))
        return grads

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality of each whole text."""
        found, group, held = [], [], 0
        for at, text in enumerate(texts):
            group.append(text)
            held += len(text)
            if held >= SCORED_TOGETHER or at == len(texts) - 1:
                found.append(self.forward(*_laid_out(group))["score"])
                group, held = [], 0
        return np.concatenate(found).astype(np.float64) if found else np.empty(0)


def train_network(texts: list[str], labels: list[int], epochs: int = 6, batch: int = 32, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts by gradient steps (Adam); both labels weigh the same."""
    network, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    by_label = [np.flatnonzero(np.array(labels) == k) for k in (0, 1)]
    if not all(map(len, by_label)):
        network.weights["out"][:] = 0
        network.weights["out_bias"][:] = 4 if len(by_label[1]) else -4 if len(by_label[0]) else 0
        return network
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    count = 0
    steps = max(len(labels) // batch, 12)
    for epoch in range(epochs):
        for _ in range(steps):
            chosen = np.concatenate([rng.choice(x, batch // 2) for x in by_label])
            grads = network.gradients(*_laid_out([texts[i] for i in chosen]), np.repeat([0, 1], batch // 2))
            count += 1
            now = rate * (0.5 + 0.5 * np.cos(np.pi * epoch / epochs))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                network.weights[k] -= now * (first[k] / (1 - 0.9**count)) / (np.sqrt(second[k] / (1 - 0.99**count)) + 1e-7)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list[str], list[int]]:
    """Whole texts and quality marks of at most ``per_label`` documents of each mark, chosen by a hash of the id."""
    marks = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("_mark"))
    picked = [marks.where(F.col("_mark") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]).distinct())  # two rows of small columns for each of per_label
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["_mark"], r["_text"]))
    return [r["_text"] for r in rows], [r["_mark"] for r in rows]


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of all documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1200) -> ByteNetwork:
    """Train on a bounded sample of the labelled documents that aren't held out."""
    return train_network(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), per_label))


def score_quality(docs: DataFrame, network: ByteNetwork, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``score`` (0 to 1, higher is better) and ``predicted`` (1 from THRESHOLD on).

    Every whole text is scored; null and empty texts get the score of an empty text.
    Equal texts get equal scores up to rounding. An empty table gives an empty result.
    """

    def prepare():
        def compute(texts: list[str]) -> list[pa.Array]:
            score = network.scores(texts)
            return [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]

        return compute

    return map_texts(docs, keep, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], prepare)


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document with a network trained on the labels that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
