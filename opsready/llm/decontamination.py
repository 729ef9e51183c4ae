"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item are compared when they share a run of
``LEAST_TILE`` words; running Karp-Rabin hashes of both find these seeds.  Seeds
on one diagonal make a match.  The longest match becomes a tile, its words are
marked in both texts, and what is left of the other matches competes again,
until no match of the least length remains.  Tiles may lie in any order, so a
passage whose sentences were moved around is covered all the same.

Words are compared in lower case and without ASCII punctuation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from opsready.llm.textarrays import Texts, as_texts, run_hashes, slices, starts_within

LEAST_TILE = 5
# Share of an item's words that tiles must cover.
COVERAGE = 0.75
# Bytes of benchmark text that are sent to the tasks at once; a larger benchmark goes over the documents in several blocks.
BLOCK_BYTES = 16 << 20

LEAKS = StructField("leaks", ArrayType(StructType([
    StructField("item_id", LongType()), StructField("n_tiles", IntegerType()),
    StructField("covered", IntegerType()), StructField("coverage", DoubleType())])))


@dataclass(frozen=True)
class Seeds:
    """Every run of ``LEAST_TILE`` words of a block of benchmark items, sorted by hash."""

    ids: list[int]
    sizes: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    positions: np.ndarray


def seeds(ids: list[int], texts: Texts) -> Seeds:
    words = texts.plain().words()
    runs, inside = run_hashes(words.hashes(), LEAST_TILE), starts_within(words.first, LEAST_TILE)
    at = np.flatnonzero(inside)
    items = np.searchsorted(words.first, at, "right") - 1
    order = np.argsort(runs[at], kind="stable")
    return Seeds(ids, np.diff(words.first), runs[at][order], items[order], (at - words.first[items])[order])


def tiles(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Lengths of the tiles between two texts whose seeds start at words x of the one and y of the other."""
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    breaks = np.flatnonzero((np.diff(x) != 1) | (np.diff(x - y) != 0)) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.append(starts, len(x))) + LEAST_TILE - 1
    heap = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, x[starts], y[starts], strict=True)]
    heapq.heapify(heap)
    marked_x, marked_y, made = set(), set(), []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [i for i in range(-n) if a + i not in marked_x and b + i not in marked_y]
        if len(free) == -n:
            made.append(-n)
            marked_x.update(range(a, a - n))
            marked_y.update(range(b, b - n))
            continue
        while free:  # what is left of the match, run by run
            run = 1
            while run < len(free) and free[run] == free[0] + run:
                run += 1
            if run >= LEAST_TILE:
                heapq.heappush(heap, (-run, a + free[0], b + free[0]))
            free = free[run:]
    return made


def leaks(texts: Texts, known: Seeds) -> list[list[dict]]:
    """For each text the items whose words it covers to the wanted share."""
    found: list[list[dict]] = [[] for _ in range(len(texts.offsets) - 1)]
    if not len(known.hashes):
        return found
    words = texts.plain().words()
    runs = run_hashes(words.hashes(), LEAST_TILE)
    low = np.searchsorted(known.hashes, runs)
    hit = np.flatnonzero((known.hashes[np.minimum(low, len(known.hashes) - 1)] == runs) & starts_within(words.first, LEAST_TILE))
    if not len(hit):
        return found
    many = np.searchsorted(known.hashes, runs[hit], "right") - low[hit]
    at = np.repeat(hit, many)
    seed = np.repeat(low[hit], many) + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
    docs, items = np.searchsorted(words.first, at, "right") - 1, known.items[seed]
    order = np.lexsort((items, docs))
    at, seed, docs, items = at[order], seed[order], docs[order], items[order]
    borders = np.concatenate([[0], np.flatnonzero(np.diff(docs) | np.diff(items)) + 1, [len(at)]])
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        size = int(known.sizes[items[a]])
        if len(np.unique(known.positions[seed[a:b]])) * LEAST_TILE < COVERAGE * size:
            continue  # not even disjoint tiles from every seed would do
        made = tiles(at[a:b], known.positions[seed[a:b]])
        if sum(made) >= COVERAGE * size:
            found[docs[a]].append({"item_id": known.ids[items[a]], "n_tiles": len(made), "covered": sum(made), "coverage": sum(made) / size})
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The items (item_id, text) in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids, texts, size = [*ids, row.item_id], [*texts, row.text], size + len(row.text)
        if size >= BLOCK_BYTES:
            yield seeds(ids, as_texts(pa.array(texts)))
            ids, texts, size = [], [], 0
    if ids:
        yield seeds(ids, as_texts(pa.array(texts)))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (text and any other columns) with a last column ``leaks``.

    It lists the items of ``benchmark`` (item_id long, text) of which a document covers
    at least ``COVERAGE`` of the words: item_id, n_tiles, covered words and coverage.
    Empty and null texts, and items of fewer than ``LEAST_TILE`` words or with a null
    id or text, match nothing.  A column named leaks in ``docs`` is replaced."""
    docs = docs.drop(LEAKS.name).withColumn(LEAKS.name, F.array().cast(LEAKS.dataType))
    schema, kind = docs.schema, pa.list_(pa.struct([("item_id", pa.int64()), ("n_tiles", pa.int32()), ("covered", pa.int32()), ("coverage", pa.float64())]))
    for block in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, texts in slices(batches):
                made = [a + b for a, b in zip(batch.column(batch.num_columns - 1).to_pylist(), leaks(texts, sent.value), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made, kind)], names=batch.schema.names)

        docs = docs.mapInArrow(run, schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, n_tiles, covered, coverage."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
