"""Find credentials in texts, and mask them.

Patterns name the candidates. What looks like an encoded key or a signed token is
decoded and parsed before it is reported: the lengths nested in a key must add up, and
a token's header must name its algorithm. Keys are also found where they are wrapped over
lines, or where their line breaks are escaped, as in JSON strings and settings files; the
length at the start of a key then tells where it ends.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ovenbird.llm.batches import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END \1PRIVATE KEY-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
#: What may stand between the characters of a key: blanks, line breaks, and escaped ones, however often escaped.
BREAK = r"(?:\s|\\[nrt]?+)"
BREAKS, PADDING = re.compile(f"{BREAK}+"), re.compile(f"{BREAK}*+=")
#: First line of a key in base64, which starts with M (an ASN.1 sequence) or b3Blb (the name of the OpenSSH format), and in hex.
BASE64 = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))(?:[A-P]|3Blb)[A-Za-z0-9+/]{11,}={0,2}")
HEX_KEY = re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{14,}")
#: The characters of a line, after breaks.
BASE64_LINE, HEX_LINE = (re.compile(f"{BREAK}*+([{digits}]++)") for digits in ("A-Za-z0-9+/", "0-9A-Fa-f"))
#: Characters that a key has at least.
SHORTEST_KEY = 32
#: Kinds in the order in which spans with the same start are listed; the first three need no parsing.
KINDS = ("assign", "access", "hex", "key", "signed")
PLAIN_KINDS = KINDS[:3]
MASK = "[SECRET]"
OPENSSH = b"openssh-key-v1\0"
SEQUENCE, CONSTRUCTED, OCTETS, KEY_PARTS = 0x30, 0x20, 0x04, (0x02, 0x30)


def nested_parts(data: bytes, depth: int = 0) -> list[int] | None:
    """Tags of the ASN.1 elements that fill ``data`` exactly, or None where a length doesn't fit."""
    tags, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length = int.from_bytes(data[at : at + width])
            at += width
        if at + length > len(data) or (tag & CONSTRUCTED and depth < 8 and nested_parts(data[at : at + length], depth + 1) is None):
            return None
        tags.append(tag)
        at += length
    return tags


def is_key(data: bytes) -> bool:
    """Whether bytes are an ASN.1 key (a sequence that starts with a number or a sequence) or an OpenSSH key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) > 0
    if len(data) < 16 or data[0] != SEQUENCE or nested_parts(data) != [SEQUENCE]:
        return False
    start = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    inner = nested_parts(data[start:])
    return inner is not None and len(inner) > 1 and inner[0] in KEY_PARTS


def is_private_key(data: bytes) -> bool:
    """Whether a key is a private one: of OpenSSH, with a version number first, or encrypted. Certificates and public keys are not."""
    if not is_key(data) or data.startswith(OPENSSH):
        return is_key(data)
    inner = data[2 + (data[1] & 0x7F if data[1] & 0x80 else 0) :]
    return inner.startswith(b"\x02\x01") or nested_parts(inner) == [SEQUENCE, OCTETS]


def _decoded(text: str) -> bytes:
    digits = BREAKS.sub("", text).rstrip("=")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4))
    except binascii.Error:
        return b""


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text[: len(text) - len(text) % 2])


def key_size(first: Callable[[int], bytes]) -> int:
    """Bytes of a key by the lengths it names, or 0 if it is none; ``first`` returns so many of its first bytes, or nothing if there are fewer."""
    head = first(7)
    if head and OPENSSH.startswith(head):
        at = len(OPENSSH)
        for part in ("cipher", "derivation", "options", "number of keys", "public", "private"):
            length = first(at + 4)[at:]
            if not length:
                return 0
            at += 4 + (0 if part == "number of keys" else int.from_bytes(length))
        return at
    width = head[1] & 0x7F if head and head[1] & 0x80 else 0
    if not head or head[0] != SEQUENCE or width > 4 or head[2 + width] not in KEY_PARTS:
        return 0
    return 2 + width + (int.from_bytes(head[2 : 2 + width]) if width else head[1])


class Wrapped:
    """Encoded characters from a place in a text on, taken together over breaks; each holds ``bits`` bits."""

    def __init__(self, text: str, start: int, line: re.Pattern, bits: int, decode: Callable[[str], bytes]) -> None:
        self.text, self.bits, self.decode, self.until = text, bits, decode, start
        self.begins, self.before, lines, number = [], [], [], 0  # of each line, its place and the characters before it
        while m := line.match(text, self.until):
            self.begins.append(m.start(1))
            self.before.append(number)
            lines.append(m[1])
            number += len(m[1])
            self.until = m.end()
        self.characters = "".join(lines)

    def key_end(self, start: int) -> int:
        """Where the private key ends that starts at ``start``, or 0 if none does."""
        line = bisect_right(self.begins, start) - 1
        low = self.before[line] + start - self.begins[line]

        def first(size: int) -> bytes:
            high = low - (-8 * size // self.bits)
            return self.decode(self.characters[low:high])[:size] if high <= len(self.characters) else b""

        size = key_size(first)
        high = low - (-8 * size // self.bits)
        if high - low < SHORTEST_KEY or not is_private_key(first(size)):
            return 0
        line = bisect_left(self.before, high) - 1
        end = self.begins[line] + high - self.before[line]
        if high < len(self.characters) and high not in self.before[line + 1 : line + 2]:
            return 0  # its last line goes on
        for _ in range(-size % 3 if self.bits == 6 else 0):
            padding = PADDING.match(self.text, end)
            end = padding.end() if padding else end
        return end


def _key_spans(text: str, key: re.Pattern, *encoding) -> list[tuple[int, int]]:
    """Start and end of keys in one encoding, on one line or wrapped."""
    spans, until, wrapped, decode = [], 0, None, encoding[-1]
    for m in key.finditer(text):
        if m.start() >= until:
            whole = len(m[0].rstrip("=")) >= SHORTEST_KEY and is_key(decode(m[0]))
            if wrapped is None or m.start() >= wrapped.until:
                wrapped = Wrapped(text, m.start(), *encoding)
            end = max(m.end() if whole else 0, wrapped.key_end(m.start()))
            if end:
                spans.append((m.start(), end))
                until = end
    return spans


def is_signed_header(part: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names an algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) in code points of every secret, by start and then kind."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = {(a, b) for _, a, b in found if text.startswith("30", a) and is_key(_from_hex(text[a:b]))}
    found += [("key", a, b) for a, b in keys.union(_key_spans(text, HEX_KEY, HEX_LINE, 4, _from_hex))]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if "eyJ" in text:
        found += [("signed", *m.span()) for m in SIGNED.finditer(text) if is_signed_header(m[1])]
    blocks = [m.span() for m in PEM.finditer(text) if is_key(_decoded(m[2]))] if "-----BEGIN" in text else []
    found += [("key", a, b) for a, b in blocks]
    found += [("key", *k) for k in _key_spans(text, BASE64, BASE64_LINE, 6, _decoded) if not any(a <= k[0] < b for a, b in blocks)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def masked(text: str) -> str:
    """The text with every secret replaced by MASK; overlapping secrets are replaced together."""
    parts, until = [], 0
    for _, start, end in secret_spans(text):
        if start >= until:
            parts += [text[until:start], MASK]
        until = max(until, end)
    return "".join(parts) + text[until:] if parts else text


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``spans``: kind, start and end of every secret in the whole text.

    A null or empty text has none. Repeated rows give repeated results.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def prepare():
        return lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in texts], kinds)]

    return map_texts(docs, keep, [StructField("spans", ArrayType(span))], prepare)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked and ``n_chars`` brought up to date; a null text becomes empty."""
    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]

    def prepare():
        def compute(texts: list[str]) -> list[pa.Array]:
            clean = [masked(t) for t in texts]
            return [pa.array(clean, pa.string()), pa.array([len(t) for t in clean], pa.int64())]

        return compute

    return map_texts(docs, docs.columns, fields, prepare).select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, tables_dir: str) -> DataFrame:
    """Per document: counts of the plain kinds, a digest of their spans, and the list of all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*PLAIN_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
