"""Where fixed-length windows of texts occur more than once in a corpus.

A text is a sequence of symbols: bytes or words.  Each window is filed under the
smallest hash of the short grams in it, so equal windows always meet, while
neighbouring windows mostly share a gram and travel together as one fragment.
Only fragments whose gram occurs again anywhere are looked at.  Equal fragments
are repeats as a whole.  A single fragment is compared with the others of its
gram by a method that the caller supplies.

A gram with very many different fragments is cut into parts, and each part meets
every other, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, mixed, prefix_hashes, slices, span_hashes, starts_within

# Fragments of one gram that one task compares at once.
PART = 2048


@dataclass(frozen=True)
class Fragments:
    """Fragments side by side: fragment i is ``symbols[offsets[i]:offsets[i + 1]]``; only those of one part are compared."""

    symbols: np.ndarray
    offsets: np.ndarray
    parts: np.ndarray
    window: int

    def window_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each window starts, and a key that equal windows of one part have in common."""
        at = np.flatnonzero(starts_within(self.offsets, self.window))
        keys = span_hashes(prefix_hashes(self.symbols), at, at + self.window)
        return at, mixed(keys ^ mixed(self.parts.astype(np.uint64))[np.searchsorted(self.offsets, at, "right") - 1])


# Yields start and end, in all symbols, of passages that consist of repeated windows.
Compare = Callable[[Fragments], Iterator[tuple[int, int]]]
# The symbols of some texts, in one row, and the first symbol of each text.
Symbols = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def _extreme(values: np.ndarray, n: int, of: np.ufunc) -> np.ndarray:
    """Smallest or largest of every n consecutive values."""
    size = 1
    while 2 * size <= n:
        values, size = of(values[:-size], values[size:]), 2 * size
    return of(values[:len(values) - (n - size)], values[n - size:])


class _Filed:
    """The windows of a slice of texts, filed under grams."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray, window: int, gram: int):
        self.prefix = prefix_hashes(symbols)
        self.window, self.first, self.width = window, first, window - gram + 1
        ends = np.arange(gram, len(symbols) + 1)
        self.grams = span_hashes(self.prefix, ends - gram, ends) >> np.uint64(1)  # fits a signed number
        self.inside = starts_within(first, window)
        self.least = _extreme(self.grams, self.width, np.minimum) if len(self.inside) else np.zeros(0, np.uint64)

    def anchors(self) -> np.ndarray:
        """The grams that windows are filed under, once for each place."""
        if not self.inside.any():
            return np.zeros(0, np.uint64)
        edge = np.zeros(self.width - 1, np.uint64)
        highest = _extreme(np.concatenate([edge, np.where(self.inside, self.least, 0), edge]), self.width, np.maximum)
        return self.grams[highest == self.grams]

    def fragments(self) -> tuple[np.ndarray, ...]:
        """Gram, hash, text, start and end (within the text) of each fragment."""
        same = self.inside[1:] & self.inside[:-1] & (self.least[1:] == self.least[:-1])
        begins = np.flatnonzero(self.inside & ~np.append(False, same)[:len(self.inside)])
        lasts = np.flatnonzero(self.inside & ~np.append(same, False)[:len(self.inside)])
        ends = lasts + self.window
        owner = np.searchsorted(self.first, begins, "right") - 1
        return self.least[begins], span_hashes(self.prefix, begins, ends), owner, begins - self.first[owner], ends - self.first[owner]


def repeated_spans(docs: DataFrame, symbols: Symbols, window: int, gram: int, compare: Compare, scratch: Scratch) -> DataFrame:
    """Spans (id, a, b), in symbols, that cover exactly the repeated windows of ``docs`` (id long, text).

    Spans may overlap.  Rows with a null id are left out."""
    docs = docs.where("id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_Filed(*symbols(texts), window, gram).anchors().view(np.int64))], ["g"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            g, f, owner, a, b = _Filed(*symbols(texts), window, gram).fragments()
            ids = batch.column("id").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(g.view(np.int64)), pa.array(f.view(np.int64)), ids, pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))], ["g", "f", "id", "a", "b"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, first = symbols(texts)
            wanted = batch.column("wanted")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            rows = pa.RecordBatch.from_struct_array(wanted.flatten())
            a, b = (first[owner] + rows.column(c).to_numpy() for c in "ab")
            made = [values[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("g"), rows.column("single"), batch.column("id").take(pa.array(owner)), rows.column("a"), pa.array(made, pa.binary())], ["g", "single", "id", "a", "symbols"])

    kind = symbols(Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))[0].dtype

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            parts = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            rows = pa.RecordBatch.from_struct_array(lists.flatten())
            if not rows.num_rows:
                continue
            pieces = [np.frombuffer(x, kind) for x in rows.column("symbols").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
            spans = np.array(list(compare(Fragments(np.concatenate(pieces), offsets, parts, window))), np.int64).reshape(-1, 2)
            owner = np.searchsorted(offsets, spans[:, 0], "right") - 1
            single = rows.column("single").to_numpy(zero_copy_only=False)[owner]
            spans, owner = spans[single], owner[single]
            at = rows.column("a").to_numpy()[owner] - offsets[owner]
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(owner)), pa.array((spans[:, 0] + at).astype(np.int32)), pa.array((spans[:, 1] + at).astype(np.int32))], ["id", "a", "b"])

    again = docs.select("text").mapInArrow(anchors, "g long").groupBy("g").count().where("count > 1").select("g")
    filed = scratch.save(docs.mapInArrow(fragments, "g long, f long, id long, a int, b int").join(again, "g"))
    distinct = scratch.save(filed.groupBy("g", "f").agg(F.count("*").alias("n"), F.min(F.struct("id", "a", "b")).alias("e")))
    whole = filed.join(distinct.where("n > 1").select("g", "f"), ["g", "f"]).select("id", "a", "b")
    open_grams = distinct.groupBy("g").agg(F.ceil(F.count("*") / PART).alias("parts"), F.min("n").alias("least")).where("least = 1").select("g", "parts")
    wanted = distinct.join(open_grams, "g").groupBy("e.id").agg(F.collect_list(F.struct("g", (F.col("n") == 1).alias("single"), "e.a", "e.b")).alias("wanted"))
    rows = docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(contents, "g long, single boolean, id long, a int, symbols binary")
    rows = rows.join(open_grams, "g").withColumn("own", F.pmod(F.xxhash64("id", "a"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parts = rows.groupBy("g", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).agg(F.collect_set(F.struct("single", "id", "a", "symbols")).alias("rows"))
    return whole.unionByName(parts.select("rows").mapInArrow(compared, "id long, a int, b int"))


def joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in ascending order, with those that overlap or touch made one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[new], ends[np.append(new[1:], True)[:len(starts)]]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (id, text) with the spans of each id as a list; null where there are none."""
    return docs.join(spans.groupBy("id").agg(F.collect_set(F.struct("a", "b")).alias("spans")), "id", "left")
