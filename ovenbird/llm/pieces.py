"""Encode text into SentencePiece ids, and decode ids into text, for merge-type (BPE) models.

The encoder doesn't replay merges over a text. It fills a prefix table: for every
prefix, the one last token its encoding can have. A vocabulary automaton lists the
tokens that end at each position; the right one is the token that may follow the last
token of the prefix before it. Two tokens may stand side by side exactly if merging
their joined text leaves the two as they are. The ids are then read off backwards.

Merges never reach across the start of a word, so the tables of all words of a batch
are filled together, one step of numpy for each position within a word.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from ovenbird.llm.batches import map_texts

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Stands between texts; no UTF-8 text holds this byte.
BREAK = 0xFF
#: Bytes of text encoded together (a longer text is taken alone); token pairs remembered, and array slots for them.
CHUNK_BYTES, PAIRS_KEPT, PAIR_SLOTS = 1 << 20, 250_000, 1 << 20
#: Where no more words than this are left at a depth, they are followed one by one.
FEW_WORDS = 32


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec:
    """Encoder and decoder for the vocabulary of one model file."""

    def __init__(self, model_path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        normal = [i for i in ids if i not in special]
        by_score = sorted(normal, key=lambda i: (-model.get_score(i), i))
        self.pieces = [name.replace(SPACE, " ") for name in names]
        self.rank = {self.pieces[i]: rank for rank, i in enumerate(by_score)}
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        surfaces = [b"" if model.is_control(i) else piece.encode() for i, piece in enumerate(self.pieces)]
        surfaces[model.unk_id()] = " ⁇ ".encode()
        for i in ids:
            if model.is_byte(i):
                value = int(names[i][3:5], 16)
                self.byte_ids[value], surfaces[i] = i, bytes([value])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.leads = np.array([name.startswith(SPACE) for name in names])
        self._build_automaton(normal)
        self.spelled = np.arange(256) >= 0x80
        self.spelled[:0x80] = [chr(i) in self.rank for i in range(0x80)]
        self.spelled[BREAK] = False
        self.nothing = len(self.pieces)  # stands before the first token of a word
        self.pieces.append("")
        self.slots = np.full(PAIR_SLOTS, -1, np.int64)
        self.pairs: dict[int, bool] = {}

    def _build_automaton(self, normal: list[int]) -> None:
        """``step[node, byte]`` is the next node (0: none, 1: the start); ``token[node]`` the piece spelled so far, or -1."""
        step, token, names = [{}, {}], [-1, -1], [self.pieces[i].encode() for i in normal]
        for i, name in zip(normal, names):
            node = 1
            for byte in name:
                if byte not in step[node]:
                    step[node][byte] = len(step)
                    step.append({})
                    token.append(-1)
                node = step[node][byte]
            token[node] = i
        self.step, self.token = np.zeros(len(step) * 256, np.int32), np.array(token, np.int32)
        for node, nexts in enumerate(step):
            for byte, to in nexts.items():
                self.step[node * 256 + byte] = to

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: join the best-ranked neighbours until none are left."""
        parts, none = list(text), len(self.rank)
        ranks = [self.rank.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.rank.get(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = self.rank.get(parts[at] + parts[at + 1], none)
        return parts

    def may_follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each ``token`` can stand after ``before``.

        Answers are kept in a dictionary, and the latest of each slot in an array that
        numpy can look up at once; both are bounded.
        """
        keys = before * np.int64(len(self.pieces)) + token
        at = (keys * 0x9E3779B97F4A7C1 >> 30) & (PAIR_SLOTS - 1)
        held = self.slots.take(at)
        missing = np.flatnonzero(held >> 1 != keys)
        if len(missing):
            new, back = np.unique(keys[missing], return_inverse=True)
            entries = (new * 2 + [self._fits(k) for k in new.tolist()])[back]
            held[missing] = self.slots[at[missing]] = entries
        return (held & 1).astype(bool)

    def _fits(self, key: int) -> bool:
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            before, token = (self.pieces[i] for i in divmod(key, len(self.pieces)))
            known = self.pairs[key] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts without begin or end ids, one after another, and how many each text has."""
        ids, counts, group, held = [np.empty(0, np.int32)], [np.empty(0, np.int64)], [], 0
        for text in texts:
            group.append((" " + text.replace(SPACE, " ")).encode() if text else b"")
            held += len(group[-1])
            if held >= CHUNK_BYTES:
                for found, into in zip(self._encode_group(group), (ids, counts)):
                    into.append(found)
                group, held = [], 0
        for found, into in zip(self._encode_group(group), (ids, counts)):
            into.append(found)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_group(self, group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"\xff".join([b"", *group, b""]), np.uint8)
        size = len(text)
        loose = self._outside_vocabulary(text)
        space = text == 0x20
        begins = np.ones(size + 1, bool)
        begins[1:size] = loose[1:] | loose[:-1] | (space[1:] & ~space[:-1])
        places = np.arange(size + 1, dtype=np.int32)
        depth = (places - np.maximum.accumulate(np.where(begins, places, 0)))[:size]
        last = np.full(size + 1, -1, np.int32)  # last[e]: the last token of the word's prefix that ends before e
        last[1:][loose] = self.byte_ids[text[loose]]
        inside = np.flatnonzero(~loose).astype(np.int32)
        depth = depth[inside]
        order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 1 << 16 else depth, kind="stable")
        inside, depth = inside[order], depth[order]
        bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)) if len(depth) else []
        for low, high in zip(bounds[:-1], bounds[1:]):
            if depth[low] and high - low <= FEW_WORDS:
                self._follow(text.tobytes(), inside[low:].tolist(), last)
                break
            end = inside[low:high]
            before = last[end] if depth[low] else np.full(len(end), self.nothing, np.int32)
            node = np.where(before >= 0, np.int32(1), np.int32(0))  # no token ends within a character
            while True:
                node = self.step.take(node * 256 + text.take(end))
                alive = np.flatnonzero(node)
                if not len(alive):
                    break
                node, before, end = node.take(alive), before.take(alive), end.take(alive) + 1
                token = self.token.take(node)
                full = np.flatnonzero(token >= 0)
                fits = full[self.may_follow(before.take(full), token.take(full))]
                last[end[fits]] = token[fits]
        chosen = np.zeros(size + 1, bool)
        at = np.flatnonzero(begins[1:]) + 1  # the ends of words
        while len(at) > FEW_WORDS:
            chosen[at] = True
            at = at - self.lengths[last[at]]
            at = at[~begins[at]]
        marked, first, tokens, lengths = (memoryview(x) for x in (chosen, begins, last, self.lengths))
        for place in at.tolist():
            marked[place] = True
            place -= lengths[tokens[place]]
            while not first[place]:
                marked[place] = True
                place -= lengths[tokens[place]]
        chosen[1:][text == BREAK] = False
        breaks = np.flatnonzero(text == BREAK)
        return last[chosen], np.diff(np.cumsum(chosen)[breaks])

    def _follow(self, text: bytes, places: list[int], last: np.ndarray) -> None:
        """Fill in ``last`` behind each of ``places``, which come by depth, byte after byte."""
        step, token, last = memoryview(self.step), memoryview(self.token), memoryview(last)
        known, number = self.pairs, len(self.pieces)
        for place in places:
            before = last[place]
            if before < 0:  # no token ends within a character
                continue
            node = step[256 + text[place]]
            while node:
                place += 1
                found = token[node]
                if found >= 0:
                    key = before * number + found
                    fits = known.get(key)
                    if self._fits(key) if fits is None else fits:
                        last[place] = found
                node = step[node * 256 + text[place]]

    def _outside_vocabulary(self, text: np.ndarray) -> np.ndarray:
        """Marks the bytes of characters that no token spells, and breaks; such bytes are tokens by themselves."""
        outside = ~self.spelled[text]
        at = np.flatnonzero((text >= 0xC0) & (text < BREAK))
        width = 2 + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        node = np.ones(len(at), np.int32)
        for offset in range(4):
            more = width > offset
            node[more] = self.step[node[more] * 256 + text[at[more] + offset]]
        unknown = self.token[node] < 0
        for offset in range(4):
            outside[at[unknown & (width > offset)] + offset] = True
        return outside

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of rows of ids; the space put before a text's first word is taken off again."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        joined = self.surface[source].tobytes()
        until = np.cumsum(counts)
        since = until - counts
        cuts = np.concatenate([[0], ends])
        full = counts > 0
        skip = np.zeros(len(counts), np.int64)
        skip[full] = self.leads[ids[since[full]]]
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip((cuts[since] + skip).tolist(), cuts[until].tolist())]


@lru_cache(2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, loaded once per process."""
    return PieceCodec(model_path)


def encode_and_decode(docs: DataFrame, model_path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``token_ids`` of each whole text and the text ``decoded`` from them.

    A null or empty text has no ids and decodes to an empty text. Rows are handled one
    by one, so repeated rows give repeated results and an empty table an empty result.
    ``model_path`` defaults to the model in TOKENIZER_DIR, looked up on the executors.
    """
    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]

    def prepare():
        tool = codec(model_path or default_model())

        def compute(texts: list[str]) -> list[pa.Array]:
            ids, counts = tool.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, ids), pa.array(tool.decode(ids, counts), pa.string())]

        return compute

    return map_texts(docs, keep, fields, prepare)


def piece_digests(spark, tables_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_and_decode(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
