"""Repair of conversations whose turns are missing, doubled, cut short or in the wrong role.

A repaired conversation is empty or alternates between user and assistant, from a
user to an assistant, after at most one system message.  Messages may be kept,
given the other role, deleted or inserted; the cheapest edits are chosen.

Each message is one of few symbols: its role and its first fault.  Equal neighbours
form runs.  What a run costs, from each place in the role pattern to each other, is
a small matrix under (min, +), and its powers of two are kept, so a long run costs a
few steps.  The choices are then unrolled from the costs, for the audit.

Messages of a conversation are read in order, one at a time.  Only its symbols and
its audit are held as a whole, a byte or so for each message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from opsready.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE = " \t\n\x0b\x0c\r"

# A symbol is 4 * fault + role: roles are system, user, assistant and any other.
ROLES = "sua"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
MUST_GO = 4 * DUPLICATE

# Places in the role pattern: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
NEVER = 1 << 60
# Where a user or assistant message may be added, and what is still to insert at the end.
ADDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
END = (0, 2 * INSERT_COST, INSERT_COST, 0)

UNROLLED = 1024
OUT_ROWS, OUT_CHARS = 10_000, 1 << 22


def _kept(symbol: int, place: int) -> int | None:
    """The place after keeping a message, None where its role does not fit."""
    role = symbol % 4
    fits = {0: (START,), 1: (START, SYSTEM, ASSISTANT), 2: (USER,)}.get(role, ())
    return role + 1 if place in fits else None


def _edits(symbol: int, place: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next place of each way to take one message, letters in ascending order."""
    yield DELETE, DELETE_COST, place
    if symbol < MUST_GO:
        extra = TRUNCATED_COST if symbol // 4 == TRUNCATED else 0
        if (kept := _kept(symbol, place)) is not None:
            yield KEEP, extra, kept
        yield REROLE, REROLE_COST + extra, ADDED[place]


@cache
def _power(symbol: int, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Cheapest cost from place to place over 2 ** exponent equal messages, insertions before each included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in PLACES) for j in PLACES) for row in half)
    costs = [[NEVER] * 4 for _ in PLACES]
    for start in PLACES:
        place, spent = start, 0
        for _ in PLACES:
            for _, cost, to in _edits(symbol, place):
                costs[start][to] = min(costs[start][to], spent + cost)
            place, spent = ADDED[place], spent + INSERT_COST
    return tuple(map(tuple, costs))


def _before(symbol: int, count: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each place to the end, ``count`` equal messages earlier than ``after``."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in _power(symbol, exponent))
    return after


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of one conversation; of equally cheap ones, the ASCII-least letters."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(min(s, MUST_GO) for s in symbols)]
    ends = [END]
    for symbol, count in reversed(runs):
        ends.append(_before(symbol, count, ends[-1]))
    cost, place, letters = ends.pop()[START], START, []
    for symbol, count in runs:
        after = ends.pop()
        for left in range(count, 0, -UNROLLED):
            part = min(left, UNROLLED)
            costs = [_before(symbol, left - part, after)]
            for _ in range(part):
                costs.append(_before(symbol, 1, costs[-1]))
            while len(costs) > 1:
                here, later = costs[-1], costs[-2]
                ways = [(letter, to, cost + later[to]) for letter, cost, to in _edits(symbol, place)]
                ways.append((INSERT, ADDED[place], INSERT_COST + here[ADDED[place]]))
                letter, place = min((letter, to) for letter, to, total in ways if total == here[place])
                letters.append(letter)
                if letter != INSERT:
                    costs.pop()
    return cost, "".join(letters) + INSERT * (END[place] // INSERT_COST)


_cheapest_of_short = lru_cache(1 << 16)(cheapest_edits)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches that stay small even if their texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == OUT_ROWS or size > OUT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows grouped by their first column; they arrive in its order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def _examine(key: object, rows: Iterator[tuple]) -> tuple:
    symbols, low, high, distinct = bytearray(), None, None, 0
    for _, turn, symbol in rows:
        symbols.append(symbol)
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
    faults = [sum(symbols.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = bytes(s % 4 for s in symbols)
    legal = sum(roles.count(pair) for pair in (b"\0\1", b"\1\2", b"\2\1"))
    cost, audit = (_cheapest_of_short if len(symbols) <= 16 else cheapest_edits)(bytes(symbols))
    gaps = high - low + 1 - distinct if distinct else 0
    return key, gaps, *faults, max(0, len(roles) - 1) - legal, cost, audit


def _named(messages: DataFrame) -> DataFrame:
    """The columns that count, with a digest that stands for the text."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", text).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _whole(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its messages in order."""
    return rows.repartition("conv_id").sortWithinPartitions(*(F.asc_nulls_first(c) for c in ("conv_id", *first, "turn", "role", "digest")))


def examined(messages: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``messages`` (conv_id, turn, role, text).

    Messages are taken by turn, nulls first; equal turns by role, then by a digest of the text.
    A message's first fault counts: ``blank`` (null text or only white space), ``duplicate`` (role
    and text occurred earlier) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).  Returns per
    conv_id, null being one of its own: gaps (turns missing between the first and the last), the number
    of each fault, illegal (neighbours whose roles may not follow each other), cost and audit: a letter for
    each edit, K(eep), R(erole), D(elete) or I(nsert).  An empty table has no conversations; more columns are ignored."""
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = _named(messages).select("conv_id", "turn", "role", "digest", end.alias("end"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("end") == "", BLANK).when(earlier, DUPLICATE).when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    role = F.coalesce(F.pmod(F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))) - 1, F.lit(4)), F.lit(3))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", _arrow_type(messages)), *((c, pa.int64()) for c in counts), ("audit", pa.string())])

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((_examine(key, rows) for key, rows in _conversations(batches)), schema)

    return _whole(rows.withColumn("symbol", 4 * fault + role)).select("conv_id", "turn", "symbol").mapInArrow(
        examine, f"conv_id {_type(messages)}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repaired(messages: DataFrame, report: DataFrame) -> DataFrame:
    """The messages that remain of ``messages``, and those inserted, by the audits in ``report`` from ``examined``.

    Returns conv_id, place (from 0), edit, role and text.  Each conversation stands in one partition, in order;
    one of which nothing remains has no rows."""
    audits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _whole(audits.withColumn("kind", F.lit(0)).unionByName(_named(messages).withColumn("kind", F.lit(1))), "kind")
    schema = pa.schema([("conv_id", _arrow_type(messages)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((row for key, rows in _conversations(batches) for row in _edited(key, rows)), schema)

    return rows.select("conv_id", "role", "text").mapInArrow(edit, f"conv_id {_type(messages)}, place long, edit string, role string, text string")


def _edited(key: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    audit, place, last = next(rows)[2], 0, None
    for letter in audit:
        _, role, text = (key, None, "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if last == "u" else "user"
        yield key, place, letter, role, text
        place, last = place + 1, role[0]


def digests(repaired_messages: DataFrame) -> DataFrame:
    """SHA-256 in lower-case hex of each conversation from ``repaired``: its ``role:text``, joined by line feeds."""
    schema = pa.schema([("conv_id", _arrow_type(repaired_messages)), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((key, _sha256(rows)) for key, rows in _conversations(batches)), schema)

    return repaired_messages.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {_type(repaired_messages)}, repaired_sha256 string")


def _sha256(rows: Iterator[tuple]) -> str:
    made, between = hashlib.sha256(), ""
    for _, role, text in rows:
        made.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return made.hexdigest()


def _type(rows: DataFrame) -> str:
    return rows.schema["conv_id"].dataType.simpleString()


def _arrow_type(rows: DataFrame) -> pa.DataType:
    return to_arrow_type(rows.schema["conv_id"].dataType)


def repair_report(messages: DataFrame) -> DataFrame:
    """``examined`` with the digest of each repaired conversation, repaired_sha256."""
    report = Scratch(messages.sparkSession).save(examined(messages))
    made = digests(repaired(messages, report)).withColumnRenamed("conv_id", "id")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return report.join(made, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(*report.columns, digest)
