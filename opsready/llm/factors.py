"""Repeated word passages of a corpus, by relative Lempel-Ziv parsing.

Fragments that may repeat are gathered by ``windows``; those that meet form a
reference block.  Each fragment is factored greedily against the rest of its block:
a factor starts at the next window that the block's index knows from another
place and runs as long as both agree.  Windows that cross the end of a
factor are looked up on their own, so nothing is lost where two factors meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, slices
from opsready.llm.windows import Fragments, joined, repeated_spans, with_spans

WORDS = 35
GRAM = 6


def factors_in(fragments: Fragments) -> Iterator[tuple[int, int]]:
    """Start and end of the factors of each fragment that are as long as a window."""
    at, keys = fragments.window_keys()
    if not len(at):
        return
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    reference = np.full(len(at), -1)  # another place with the same window
    reference[order[1:][same]] = at[order[:-1][same]]
    reference[order[:-1][same]] = at[order[1:][same]]
    known = np.flatnonzero(reference >= 0)
    places, sources, symbols, offsets = at[known], reference[known], fragments.symbols, fragments.offsets
    i = 0
    while i < len(places):
        a, b = int(places[i]), int(sources[i])
        room = min(int(offsets[np.searchsorted(offsets, x, "right")]) - x for x in (a, b))
        differ = np.flatnonzero(symbols[a:a + room] != symbols[b:b + room])
        end = a + (int(differ[0]) if len(differ) else room)
        yield a, end
        i = max(i + 1, int(np.searchsorted(places, end - fragments.window + 1)))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return words.hashes(), words.first


def without_repeated_passages(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """``docs`` (id long, text) without the words that any run of ``length`` words covers which starts anywhere else too.

    Words are divided by ASCII white space.  Returns for every row id, n_words, n_removed and kept (the
    remaining words, joined by one space).  A null text has no words.  Rows with a null
    id lose nothing.  An id should be unique: rows that repeat one share its spans."""
    spans = repeated_spans(docs, _words, length, GRAM, factors_in, Scratch(docs.sparkSession))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words, kept, removed = texts.words(), [], []
            for i, spans in enumerate(batch.column("spans")):
                text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().split()
                gone = 0
                if spans.is_valid:
                    found = pa.RecordBatch.from_struct_array(spans.values)
                    starts, ends = joined(*(np.minimum(found.column(c).to_numpy(), len(text)) for c in "ab"))
                    for a, b in zip(starts[::-1].tolist(), ends[::-1].tolist(), strict=True):
                        del text[a:b]
                        gone += b - a
                kept.append(b" ".join(text).decode())
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    return with_spans(docs.select("id", "text"), spans).mapInArrow(cut, "id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages: doc_id, n_words, n_removed, kept_sha256."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("id"), "text")
    return without_repeated_passages(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
