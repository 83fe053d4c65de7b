"""Repair the order of roles in conversations at the least cost.

A conversation should open with a system turn or none, followed by pairs of a user's and
an assistant's turn. A parser of this grammar reads the turns. Where one doesn't fit, the
parser follows every possible edit at once: it keeps stacks of what it has read, which
share what lies below, and of stacks with an equal top it goes on with the cheapest, since
what may follow depends on the top alone.

Conversations are cut into pieces of bounded length, so that a very long one is worked on
by many tasks. Each piece is read from every top that may come before it; then, piece
after piece, the cheapest way through is chosen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ovenbird.llm.batches import slices
from ovenbird.operators.identity import with_identity
from ovenbird.session import work_folder

#: Tops of a stack: nothing read, a system turn, a user's turn without answer, and finished pairs.
START, OPENED, ASKED, PAIRED = range(4)
#: Cost of an edit, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns of a piece.
PIECE = 4096
BLANK = "\x20\t\n\x0b\f\r"
#: A letter for each turn: by its role (system, user, assistant, another), and whether it is sound, truncated or to be deleted.
CODES = "abcdefghijkl"
ROLES = {"u": "user", "a": "assistant"}
ROUTES = "array<struct<begin: int, end: int, cost: long, audit: string>>"

Stack = tuple[int, "Stack | None"]
Tops = dict[int, tuple[int, str, Stack]]


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack once a turn is read, with a finished pair put together with those below it; None where the turn can't follow."""
    if role == "s" and stack[0] == START:
        return OPENED, stack
    if role == "u" and stack[0] != ASKED:
        return ASKED, stack
    if role == "a" and stack[0] == ASKED:
        below = stack[1]
        return PAIRED, below[1] if below[0] == PAIRED else below
    return None


def _add(tops: Tops, cost: int, audit: str, stack: Stack | None) -> bool:
    """Keep the cheaper of two stacks with an equal top, or of equally cheap ones that whose audit sorts first."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def with_insertions(tops: Tops) -> Tops:
    """The tops that can be reached by inserting turns."""
    tops = dict(tops)
    changed = True
    while changed:
        changed = any([_add(tops, cost + INSERT, audit + "I", shift(stack, role)) for cost, audit, stack in list(tops.values()) for role in ROLES])
    return tops


def read_turn(tops: Tops, code: str) -> Tops:
    """The tops after one more turn, which is kept, given another role, or deleted."""
    role, fault = divmod(CODES.index(code), 3)
    after: Tops = {}
    for cost, audit, stack in with_insertions(tops).values():
        _add(after, cost + DELETE, audit + "D", stack)
        if fault < 2:
            _add(after, cost + TRUNCATED * fault, audit + "K", shift(stack, "sua-"[role]))
            for other in ROLES:
                _add(after, cost + REROLE + TRUNCATED * fault, audit + "R", shift(stack, other))
    return after


BEGINNINGS: dict[int, Stack] = {START: (START, None), OPENED: (OPENED, (START, None)), ASKED: (ASKED, (START, None)), PAIRED: (PAIRED, (START, None))}


@lru_cache(1 << 16)
def routes(codes: str) -> list[dict]:
    """The cheapest way through a piece from each top to each."""
    found = []
    for begin, stack in BEGINNINGS.items():
        tops: Tops = {begin: (0, "", stack)}
        for code in codes:
            tops = read_turn(tops, code)
        found += [{"begin": begin, "end": end, "cost": cost, "audit": audit} for end, (cost, audit, _) in tops.items()]
    return found


def cheapest_repair(pieces: list[dict]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest way through all pieces, and for each piece the top it begins with and its edits."""
    best = {START: (0, "", None)}
    for piece in pieces:
        after: dict = {}
        for route in piece["routes"]:
            if route["begin"] in best:
                cost, audit, before = best[route["begin"]]
                way = cost + route["cost"], audit + route["audit"], (before, route["begin"], route["audit"])
                if route["end"] not in after or way[:2] < after[route["end"]][:2]:
                    after[route["end"]] = way
        best = after
    ends = []
    for top, (cost, audit, way) in best.items():
        closed = with_insertions({top: (0, "", BEGINNINGS[top])})
        ends += [(cost + closed[end][0], audit + closed[end][1], closed[end][1], way) for end in (START, PAIRED) if end in closed]
    cost, _, added, way = min(ends, key=lambda end: end[:2])
    parts = []
    while way:
        way, begin, audit = way
        parts.append((begin, audit + added))
        added = ""
    return cost, parts[::-1]


def applied(begin: int, audit: str, codes: str) -> Iterator[tuple[int, str, str | None]]:
    """For each edit the number of the turn it is made at, the edit, and the role it gives, if any."""
    stack, turn = BEGINNINGS[begin], 0
    for edit in audit:
        role = "a" if stack[0] == ASKED else "u"
        yield turn, edit, ROLES[role] if edit in "RI" else None
        if edit != "D":
            stack = shift(stack, "sua-"[CODES.index(codes[turn]) // 3] if edit == "K" else role)
        turn += edit != "I"


def _map_rows(rows: DataFrame, function: Callable[[dict], Iterable[tuple]], fields: str) -> DataFrame:
    """``conv_id`` and ``fields`` for everything that ``function`` yields for a row."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row["conv_id"], *out) for row in batch.to_pylist() for out in function(row)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, out)) for out in found], arrow)

    return rows.mapInArrow(run, schema)


def _settle(row: dict) -> Iterator[tuple]:
    pieces = sorted(row["pieces"], key=lambda piece: piece["first"])
    cost, parts = cheapest_repair(pieces)
    roles = "".join("sua-"[CODES.index(code) // 3] for piece in pieces for code in piece["codes"])
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    yield cost, "".join(audit for _, audit in parts), illegal, [{"first": p["first"], "codes": p["codes"], "begin": b, "audit": a} for p, (b, a) in zip(pieces, parts)]


def _edits(row: dict) -> Iterator[tuple]:
    part = row["part"]
    for number, (turn, edit, role) in enumerate(applied(part["begin"], part["audit"], part["codes"])):
        yield part["first"], number, None if edit == "I" else part["first"] + turn, edit, role


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each conversation's faults and cheapest repair, and its turns with what becomes of them.

    The first DataFrame has ``conv_id``, ``gaps`` (turn numbers missing between the first
    and the last), the number of ``blank``, ``duplicate`` and ``truncated`` turns (only a
    turn's first fault counts), of ``illegal`` neighbours, the repair's ``cost``, and its
    ``audit``: a letter for each turn kept (K), given another role (R), deleted (D) or
    inserted (I). Of equally cheap repairs the one whose audit sorts first is taken.

    The second has ``conv_id``, ``first`` and ``number`` (by which the turns of a
    conversation are sorted), ``edit``, ``turn``, ``role`` and ``text``; inserted turns
    have no turn number and no text.

    Turns are taken by number, those without one first, and those with one number by role
    and text. Null roles and texts count as empty. Rows without conv_id belong to no
    conversation and are left out. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = work_folder(spark, "turn-repair")
    whole = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sorted_by = {"_start": F.substring("text", 1, 64), "_rest": F.xxhash64("text")}
    numbered = with_identity(whole.withColumns(sorted_by), ["conv_id", "turn", "role", *sorted_by], id_column="place")
    numbered.drop(*sorted_by).write.parquet(f"{folder}/turns")
    stored = spark.read.parquet(f"{folder}/turns")
    kinds = stored.select("place", "conv_id", "role", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = kinds.groupBy("conv_id", "role", "a", "b").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    end = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    judged = stored.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), end.alias("end")).join(firsts, "place", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    state = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    marked = judged.withColumn("fault", fault).withColumn("code", F.substring(F.lit(CODES), 3 * role + state + 1, F.lit(1)))
    marked.select("conv_id", "turn", "place", "fault", "code").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")

    in_order = F.sort_array(F.collect_list(F.struct("place", "code")))
    pieces = marks.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(F.min("place").alias("first"), F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"))
    routed = _map_rows(pieces, lambda row: [(row["first"], row["codes"], routes(row["codes"]))], f"first long, codes string, routes {ROUTES}")
    gathered = routed.groupBy("conv_id").agg(F.collect_list(F.struct("first", "codes", "routes")).alias("pieces"))
    parts = "array<struct<first: long, codes: string, begin: int, audit: string>>"
    _map_rows(gathered, _settle, f"cost long, audit string, illegal long, parts {parts}").write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = [F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")]
    faults = marks.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *counts)
    summary = faults.join(repairs, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = _map_rows(repairs.select("conv_id", F.explode("parts").alias("part")), _edits, "first long, number long, place long, edit string, new_role string")
    texts = stored.select("place", "turn", "role", "text")
    repaired = edits.join(texts, "place", "left").select("conv_id", "first", "number", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summary, repaired


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns as lines of ``role:text``, read in order and never held together."""
    lines = repaired.where("edit <> 'D'").select("conv_id", "first", "number", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = StructType([lines.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for whole in batches:
            for batch in slices(whole):
                done = []
                for name, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                    if digest and name == current:
                        digest.update(b"\n")
                    else:
                        if digest:
                            done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                        current, digest = name, hashlib.sha256()
                    digest.update(line.encode())
                yield pa.RecordBatch.from_pylist(done, arrow)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], arrow)

    order = ["conv_id", "first", "number"]
    return lines.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "line").mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of every conversation in ``conversations``; those without turns have zeros and empty text."""
    summary, repaired = repair_conversations(turns)
    found = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(summary, "conv_id", "left").join(repaired_digests(repaired), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = hashlib.sha256().hexdigest()
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
