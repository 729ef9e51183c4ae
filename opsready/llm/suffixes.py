"""Repeated byte strings of a corpus, from the common-prefix intervals of suffix arrays.

Fragments of text that may repeat are gathered by ``windows``.  The suffixes that
start a repeat are sorted, and the lengths of the prefixes that neighbours share are
scanned with a stack.  This yields the tree of common-prefix intervals.  An
interval whose occurrences follow different bytes cannot be extended to the left:
it is a maximal repeat, with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, slices
from opsready.llm.windows import Fragments, joined, repeated_spans, with_spans

LENGTH = 200
GRAM = 32


def shared_prefix(x: bytes, y: bytes) -> int:
    """Number of bytes that both begin with."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(suffixes: Sequence[bytes], left: Sequence[int], least: int) -> Iterator[tuple[int, list[int]]]:
    """Length and occurrences (places in ``suffixes``) of each maximal repeat of at least ``least`` bytes.

    ``left`` holds the byte before each suffix; a negative one differs from all others."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack: list[list] = []  # open intervals: length, first place, the one byte to their left or None if there are several
    for place, i in enumerate(order):
        shared = 0 if not place else shared_prefix(suffixes[order[place - 1]], suffixes[i])
        begin, before = place, left[i] if left[i] >= 0 else None
        fresh = [len(suffixes[i]), begin, before]
        while stack and stack[-1][0] > shared:
            length, begin, bytes_before = stack.pop()
            if length >= least and bytes_before is None and place - begin > 1:
                yield length, order[begin:place]
            if stack and stack[-1][0] >= shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == bytes_before else None
            else:
                stack.append([shared, begin, bytes_before])
        if stack and stack[-1][0] == len(suffixes[i]):
            stack[-1][2] = stack[-1][2] if stack[-1][2] == before else None
        else:
            stack.append(fresh)
    while stack:
        length, begin, bytes_before = stack.pop()
        if length >= least and bytes_before is None and len(order) - begin > 1:
            yield length, order[begin:]
        if stack:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == bytes_before else None


def repeats_in(fragments: Fragments) -> Iterator[tuple[int, int]]:
    """Start and end of every occurrence of a maximal repeat that is as long as a window.

    Suffixes are cut at two windows, so that a long run of one pattern stays cheap; every
    window's length of a fragment, repeats start anew and take up what was cut."""
    at, keys = fragments.window_keys()
    if not len(at):
        return
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    groups = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(groups, len(at)))
    # Suffixes that all follow the same byte start no maximal repeat; the start of a fragment may always be one.
    before = fragments.symbols[np.maximum(at - 1, 0)].astype(np.int64)
    before[(at - fragments.offsets[np.searchsorted(fragments.offsets, at, "right") - 1]) % fragments.window == 0] = -1
    varied = np.minimum.reduceat(before, groups) != np.maximum.reduceat(before, groups)
    varied |= np.minimum.reduceat(before, groups) < 0
    text, ends = fragments.symbols.tobytes(), fragments.offsets
    for group, size in zip(groups[(sizes > 1) & varied].tolist(), sizes[(sizes > 1) & varied].tolist(), strict=True):
        starts = at[group:group + size]
        stops = np.minimum(ends[np.searchsorted(ends, starts, "right")], starts + 2 * fragments.window)
        suffixes = [text[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        longest: dict[int, int] = {}
        for length, occurrences in maximal_repeats(suffixes, before[group:group + size].tolist(), fragments.window):
            for i in occurrences:
                longest[i] = max(length, longest.get(i, 0))
        for i, length in longest.items():
            yield int(starts[i]), int(starts[i]) + length


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (id long, text) without the bytes that any string of ``length`` bytes covers which starts anywhere else too.

    Returns for every row id, n_bytes, kept (the remaining bytes) and spans (start and
    end of each removed run, in order).  A null text counts as empty.  Rows with a null id lose nothing.
    An id should be unique: rows that repeat one share its spans."""
    spans = repeated_spans(docs, _bytes, length, GRAM, repeats_in, Scratch(docs.sparkSession))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            kept, removed = [], []
            for i, spans in enumerate(batch.column("spans")):
                text = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                found = pa.RecordBatch.from_struct_array(spans.values) if spans.is_valid else None
                starts, ends = joined(*(np.minimum(found.column(c).to_numpy(), len(text)) for c in "ab")) if found else ((), ())
                removed.append([{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)])
                places = [0, *(x for pair in zip(starts, ends, strict=True) for x in pair), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(places[::2], places[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(texts.offsets)), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["id", "n_bytes", "kept", "spans"])

    return with_spans(docs.select("id", "text"), spans).mapInArrow(cut, "id long, n_bytes long, kept binary, spans array<struct<start: int, end: int>>")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("id"), "text")
    return without_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
