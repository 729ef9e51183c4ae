"""Stretches of a text that repeat with a period, such as a looping sentence.

A run is a stretch of consecutive words that repeats its first ``period`` words at least
twice and can't be longer.  It starts at two equal word sequences, one period apart,
that no equal word precedes and none follows: a maximal pair.  Those pairs come from
the tree of common-prefix intervals of the text's suffix array, read from the leaves.
Each interval lists its occurrences in order.  Where two lists meet, only new neighbours in the
text can be one smallest period apart, and a pair that is no farther apart than it is long
is a run as it stands.  Occurrences that all follow the same word form one class, in which
there is nothing to compare.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.llm.textarrays import Words, mixed, run_hashes, slices, starts_within

LEAST_WORDS = 12
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# What precedes the first word of a text.
NOTHING = -1


def _suffix_order(names: np.ndarray) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4 ... symbols by their content, until no two are equal."""
    ranks, size = [np.unique(names, return_inverse=True)[1].astype(np.int32)], 1
    while len(names) and ranks[-1].max() + 1 < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (len(names) + 1) + after, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return ranks


def _shared_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of symbols that the suffixes at ``a`` and ``b`` both begin with."""
    shared, last = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + shared <= last
        same = inside & (ranks[level][np.minimum(a + shared, last)] == ranks[level][np.minimum(b + shared, last)])
        shared += same.astype(np.int64) << level
    return shared


def runs_at(suffixes: list[int], shared: list[int], left: dict[int, int], least: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of each run of at least ``least`` symbols.

    ``suffixes`` are starts in suffix order, ``shared`` holds the common prefix of each with the one before,
    and ``left`` the symbol before each.  Shared prefixes below half of ``least`` separate what has no run in common."""
    found: list[tuple[int, int, int]] = []

    def joined(depth: int, one: tuple, other: tuple) -> tuple[list[int], int | None]:
        (many, many_left), (few, few_left) = (one, other) if len(one[0]) >= len(other[0]) else (other, one)
        for i in few:
            insort(many, i)
        if many_left is None or many_left != few_left:
            new = set(few)
            for i in few:
                at = bisect_left(many, i)
                for a, b in ((at - 1, at), (at, at + 1)):
                    if a >= 0 and b < len(many) and (many[a] in new) != (many[b] in new):
                        start, period = many[a], many[b] - many[a]
                        if period <= depth and depth + period >= least and left[start] != left[many[b]]:
                            found.append((start, depth + period, period))
            many_left = None
        return many, many_left

    open_intervals: list[tuple[int, tuple]] = []
    for place, i in enumerate(suffixes):
        if place:
            depth = shared[place]
            while open_intervals and open_intervals[-1][0] >= depth:
                above, members = open_intervals.pop()
                child = joined(above, members, child)
            if 2 * depth >= least:
                open_intervals.append((depth, child))
        child = [i], left[i]
    while open_intervals:
        above, members = open_intervals.pop()
        child = joined(above, members, child)
    return found


def runs_in(words: Words, least: int = LEAST_WORDS) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any: start (word number), length and period, by start, then period."""
    hashes, first, gram = words.hashes(), words.first, (least + 1) // 2
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Both ends of a pair begin with the same words; of those, some occurrences must follow different words.
    at = np.flatnonzero(starts_within(first, gram))
    keys = run_hashes(hashes, gram)[at] + mixed(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    groups = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(at) else at
    before = hashes[np.maximum(at - 1, 0)]
    varied = (np.minimum.reduceat(before, groups) != np.maximum.reduceat(before, groups)) if len(at) else np.zeros(0, bool)
    opening = np.isin(at, first)
    varied |= np.logical_or.reduceat(opening, groups) if len(at) else varied
    sizes = np.diff(np.append(groups, len(at)))
    at = np.sort(at[np.repeat(varied & (sizes > 1), sizes)])
    if not len(at):
        return {}
    # Only the texts that hold such words are sorted, with a symbol of its own after each.
    chosen = np.unique(text[at])
    lengths = np.diff(first)[chosen]
    starts = np.cumsum(lengths + 1) - lengths - 1
    inside = np.isin(text, chosen)
    places = np.arange(inside.sum()) + np.repeat(np.arange(len(chosen)), lengths)
    names = np.arange(len(places) + len(chosen), dtype=np.uint64)
    names[places] = mixed(hashes[inside] + mixed(text[inside].astype(np.uint64) + np.uint64(1)))
    shift = starts - first[chosen]
    candidates = at + shift[np.searchsorted(chosen, text[at])]
    ranks = _suffix_order(names)
    candidates = candidates[np.argsort(ranks[-1][candidates])]
    shared = np.append(0, _shared_prefixes(ranks, candidates[:-1], candidates[1:]))
    left = np.where(np.isin(candidates, starts), NOTHING, ranks[0][np.maximum(candidates - 1, 0)])
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in sorted(runs_at(candidates.tolist(), shared.tolist(), dict(zip(candidates.tolist(), left.tolist(), strict=True)), least), key=lambda r: (r[0], r[2])):
        i = int(np.searchsorted(starts, start, "right")) - 1
        found.setdefault(int(chosen[i]), []).append((start - int(starts[i]), length, period))
    return found


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [word for word, gone in zip(words, dropped.tolist(), strict=True) if not gone]
    return b" ".join(words)


def collapsed(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of at least ``least`` words in each row of ``docs`` (id, text), and its text with each run's repetitions removed.

    Returns id, runs (start, length, period; by start, then period) and collapsed: the words that no run
    contains after its first period, joined by one space.  Words are separated by ASCII white space.  Every row
    is treated by itself, so ids may be null or repeat; a null text has no words.  More columns are ignored."""
    kind = docs.schema["id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            runs = runs_in(texts.words(), least)
            kept = [_collapsed(texts.data[a:b].tobytes(), runs.get(i, [])) for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True))]
            found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.get(i, ())] for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, _RUNS), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    return docs.select("id", "text").mapInArrow(collapse, f"id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first, then that of the smaller period, is shown; without runs its
    columns are null.  ``exponent_milli`` is how often it repeats, in thousandths."""
    rows = collapsed(docs.select(F.col("doc_id").alias("id"), "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return rows.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
