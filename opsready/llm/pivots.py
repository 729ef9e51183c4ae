"""Exact search for the largest inner products, by elimination with a table of pivot distances.

One more coordinate gives all candidates the same length, so that the nearest candidate
is the one with the largest inner product.  Distances to a few pivots are computed once for every
vector.  By the triangle inequality, no candidate is nearer to a query than any pivot's two distances
differ, which bounds its inner product from above.  Candidates are taken in the order of
their bounds, until the next bound is below the worst result kept.

Vectors stand in blocks around their nearest pivot.  A query first searches its own block; then
the range of each other block's distances tells whether it may hold anything better.  Only such
blocks are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch

PIVOTS = 32
# Pivots are chosen among this many vectors.
SAMPLE = 4096
# Vectors in a block; larger blocks are made where there would be too many for one table of their ranges.
BLOCK, MOST_BLOCKS = 8192, 16384
BLOCKS_IN_CELL = 1 << 20
# Candidates that are evaluated at a time.
STEP = 256
EXACT = float(1 << 53)
FOUND = "query long, id long, score long"


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of ``sample`` that lie far from each other."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not nearest.max():
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


class PivotTable:
    """Distances to pivots, with candidates raised to the norm of the longest; ``longest`` is its square."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest
        self.raised = self._raise(pivots)

    def _raise(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.longest - vectors @ self.pivots.T - np.outer(self._raise(vectors), self.raised)), 0))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((vectors ** 2).sum(axis=1)[:, None] + self.longest - 2 * vectors @ self.pivots.T, 0))

    def bound(self, query: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """The largest inner product that a candidate at least ``gaps`` away may have, rounding included."""
        squares = float(query @ query) + self.longest
        return (squares - gaps ** 2) / 2 + 1 + squares * 1e-6


def search_block(table: PivotTable, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, query: int, vector: np.ndarray,
                 to_pivots: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the up to ``k`` best candidates with a score of ``least`` or more, ties to the smaller id."""
    bounds = table.bound(vector, np.abs(distances - to_pivots).max(axis=1))
    order = np.flatnonzero((bounds >= least) & (ids != query))
    order = order[np.argsort(-bounds[order])]
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), STEP):
        if bounds[order[at]] < least:
            break
        new = order[at:at + STEP]
        best_ids, best = np.append(best_ids, ids[new]), np.append(best, vectors[new] @ vector)
        kept = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[kept], best[kept]
        if len(best) == k:
            least = max(least, best[-1])
    return best_ids[best >= least], best[best >= least]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(rows: DataFrame) -> DataFrame:
    return rows.select("id", "vector").where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())).distinct()


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each of ``queries`` (id long, vector array<long>) with ``vectors`` (same columns).

    Returns query, rank from 1, id and score.  Ties go to the smaller id, and a row is never its own
    result.  Null ids, and vectors that are null or hold a null, take no part; repeated rows count once; shorter vectors
    count as if filled up with zeros.  Squared norms must stay below 2 ** 53, so that all scores are exact."""
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    vectors, queries = _usable(vectors), _usable(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = vectors.agg(F.count("id"), F.max(F.size("vector")), F.max(norm)).unionAll(queries.agg(F.count("id"), F.max(F.size("vector")), F.max(norm))).collect()
    if not all(count for count, _, _ in sizes):
        return spark.createDataFrame([], "query long, rank int, id long, score long")
    width, longest = max(1, *(s[1] for s in sizes)), sizes[0][2]
    if max(s[2] for s in sizes) >= EXACT:
        raise ValueError("vectors are too long for exact scores")
    filled = F.slice(F.concat(F.col("vector").cast("array<double>"), F.array_repeat(F.lit(0.0), width)), 1, width).alias("vector")
    vectors, queries = vectors.select("id", filled), queries.select("id", filled)
    sample = vectors.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE).collect()
    table = PivotTable(choose_pivots(np.array([r.vector for r in sample])), longest)

    def with_distances(of: str):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = getattr(table, of)(_matrix(batch.column("vector")))
                lists = pa.ListArray.from_arrays(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1], made.ravel())
                yield batch.append_column("distances", lists).append_column("cell", pa.array(made.argmin(axis=1)))
        return add

    made = "id long, vector array<double>, distances array<double>, cell long"
    points = scratch.save(vectors.mapInArrow(with_distances("of_candidates"), made))
    most = max(BLOCK, -(-sizes[0][0] // MOST_BLOCKS))
    parts = {cell: -(-count // most) for cell, count in points.groupBy("cell").count().collect()}
    block = F.col("cell") * BLOCKS_IN_CELL + F.pmod(F.xxhash64("id", "vector"), F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for p in parts.items() for x in p)), "cell"), F.lit(1)))
    points = points.withColumn("block", block)
    ranges = [F.array(*(of(F.col("distances")[i]) for i in range(len(table.pivots)))) for of in (F.min, F.max)]
    blocks = np.array([(r[0], *r[1], *r[2]) for r in points.groupBy("block").agg(*ranges).collect()])
    asked = scratch.save(queries.mapInArrow(with_distances("of_queries"), made).withColumn("block", block).withColumn("least", F.lit(float("-inf"))))
    near = scratch.save(_searched(points, asked, table, k))
    worst = near.groupBy("query").agg(F.count("id").alias("found"), F.min("score").alias("worst")).where(F.col("found") >= k)
    least = F.coalesce(F.col("worst").cast("double"), F.col("least")).alias("least")
    open_queries = asked.join(worst, asked.id == worst["query"], "left").select("id", "vector", "distances", F.col("block").alias("searched"), least)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that may hold a better result."""
        low, high = np.split(blocks[:, 1:], 2, axis=1)
        for batch in batches:
            vectors, distances = _matrix(batch.column("vector")), _matrix(batch.column("distances"))
            for i, (searched, worst) in enumerate(zip(batch.column("searched").to_pylist(), batch.column("least").to_pylist(), strict=True)):
                gaps = np.maximum(np.maximum(low - distances[i], distances[i] - high).max(axis=1), 0)
                chosen = blocks[(table.bound(vectors[i], gaps) >= worst) & (blocks[:, 0] != searched), 0].astype(np.int64)
                row = batch.select(["id", "vector", "distances", "least"]).take(pa.array(np.full(len(chosen), i)))
                yield row.append_column("block", pa.array(chosen))

    further = open_queries.mapInArrow(choose, "id long, vector array<double>, distances array<double>, least double, block long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = near.unionAll(_searched(points, further, table, k))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _searched(points: DataFrame, queries: DataFrame, table: PivotTable, k: int) -> DataFrame:
    """The best results of each query within its block.

    A block's vectors come first, then its queries one batch after another, so that only the block is held."""
    columns = ["block", "id", "vector", "distances"]
    rows = points.select(F.lit(0).alias("kind"), *columns, F.lit(None).cast("double").alias("least")).unionAll(queries.select(F.lit(1), *columns, "least"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held = None, [], None
        for batch in batches:
            labels = batch.column("block").to_numpy() * 2 + batch.column("kind").to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                part = batch.slice(a, b - a)
                ids, vectors, distances = part.column("id").to_numpy(), _matrix(part.column("vector")), _matrix(part.column("distances"))
                if labels[a] // 2 != block:
                    block, parts, held = labels[a] // 2, [], None
                if labels[a] % 2 == 0:
                    parts.append((ids, vectors, distances))
                    continue
                if held is None and parts:
                    held, parts = [np.concatenate(x) for x in zip(*parts, strict=True)], []
                if held is None:
                    continue
                for i, least in enumerate(part.column("least").to_pylist()):
                    found, scores = search_block(table, *held, ids[i], vectors[i], distances[i], least, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[i])), pa.array(found), pa.array(scores.astype(np.int64))], ["query", "id", "score"])

    return rows.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(search, FOUND)


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, in steps of 1/1024: query_id, rank, vec_id, score."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return largest_products(vectors, vectors.where("id % 100 = 0")).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
