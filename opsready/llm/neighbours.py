"""Nearest vectors by cosine, from a navigable small-world graph for each shard.

Distinct vectors are dealt over shards by their hash.  A shard's graph has several layers,
each with a fraction of the nodes of the one below, and is stored as flat arrays
of neighbours.  A search walks greedily down the layers and keeps the best
``BEAM`` nodes on the last.  Queries go to every shard in blocks, and the
results are merged.  All vectors are indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch

SHARD = 4096
QUERY_BLOCK = 4096
NEIGHBOURS = 16
CANDIDATES = 48
BEAM = 64
GRAPH = pa.list_(pa.struct([("nodes", pa.binary()), ("links", pa.binary())]))


def _layer(unit: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Neighbours of each node on one layer, -1 where there are fewer: near ones that lie in different directions."""
    own, count = unit[nodes], min(CANDIDATES, len(nodes) - 1)
    near = np.empty((len(nodes), count), np.int64)
    for a in range(0, len(nodes), 1024):
        close = own[a:a + 1024] @ own.T
        close[np.arange(len(close)), np.arange(a, a + len(close))] = -2
        top = np.argpartition(-close, count - 1, axis=1)[:, :count] if count else near[a:a + 1024]
        near[a:a + 1024] = np.take_along_axis(top, np.argsort(-np.take_along_axis(close, top, 1), axis=1, kind="stable"), 1)
    chosen, taken = np.full((len(nodes), NEIGHBOURS), -1), np.zeros(len(nodes), np.int64)
    for j in range(count):
        new = own[near[:, j]]
        to_node = np.einsum("nd,nd->n", new, own)
        to_chosen = np.einsum("nd,nkd->nk", new, own[chosen])
        to_chosen[chosen < 0] = -2
        good = (taken < NEIGHBOURS) & (to_chosen.max(axis=1) < to_node)
        chosen[good, taken[good]] = near[good, j]
        taken += good
    # Edges lead both ways, as far as there is room for twice as many.
    links = np.full((len(nodes), 2 * NEIGHBOURS), -1)
    links[:, :NEIGHBOURS] = chosen
    source, slot = np.nonzero(chosen >= 0)
    target = chosen[source, slot]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < NEIGHBOURS
    links[target[fits], NEIGHBOURS + place[fits]] = source[fits]
    return np.where(links >= 0, nodes[links], -1).astype(np.int32)


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: nodes in ascending order and their neighbours."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    heights = np.random.default_rng(len(vectors)).geometric(1 - 1 / NEIGHBOURS, len(vectors))
    heights[0] = heights.max()
    return [(nodes := np.flatnonzero(heights >= h), _layer(unit, nodes)) for h in range(heights.max(), 0, -1)]


def search(unit: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray) -> list[int]:
    """The best nodes found for a unit vector, nearest first."""
    best = [(float(unit[0] @ query), 0)]
    for level, (nodes, links) in enumerate(layers):
        width = BEAM if level == len(layers) - 1 else 1
        seen = {i for _, i in best}
        open_nodes = [(-s, i) for s, i in best]
        heapq.heapify(open_nodes)
        heapq.heapify(best)
        while open_nodes:
            score, node = heapq.heappop(open_nodes)
            if len(best) >= width and -score < best[0][0]:
                break
            new = [i for i in set(links[np.searchsorted(nodes, node)].tolist()) if i >= 0 and i not in seen]
            seen.update(new)
            for s, i in zip((unit[new] @ query).tolist(), new, strict=True):
                if len(best) < width or s > best[0][0]:
                    heapq.heappush(open_nodes, (-s, i))
                    heapq.heappush(best, (s, i))
                    if len(best) > width:
                        heapq.heappop(best)
    return [i for _, i in sorted(best, reverse=True)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` (id long, vector array<double>) for each of ``queries`` (same columns).

    Returns query, rank from 1, id and score, the cosine in double precision; ties go to the
    smaller id, and a row is never its own neighbour.  Null ids, and vectors that are null, empty, zero or
    hold null or non-finite components, take no part.  Vectors of another length are never neighbours."""
    scratch = Scratch(vectors.sparkSession)
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Equal vectors have equal scores: of each, the smallest ids suffice, one more for the query's own.
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.where(usable).distinct().withColumn("r", F.row_number().over(by_vector)).where(F.col("r") <= k + 1)
    distinct = scratch.save(distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // SHARD))
    queries = queries.where(usable)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                made = build(_matrix(batch.column("nodes")[row].values.field("vector")))
                yield batch.slice(row, 1).append_column("layers", pa.array([[{"nodes": n.astype(np.int32).tobytes(), "links": l.tobytes()} for n, l in made]], GRAPH))

    nodes = distinct.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard")).agg(F.collect_list(F.struct("ids", "vector")).alias("nodes"))
    graphs = scratch.save(nodes.repartition(shards, "shard").mapInArrow(index, "length int, shard long, nodes array<struct<ids: array<long>, vector: array<double>>>, layers array<struct<nodes: binary, links: binary>>"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held, graph, asked = (batch.column(c)[row] for c in ("nodes", "layers", "queries"))
                matrix, ids = _matrix(held.values.field("vector")), held.values.field("ids").to_pylist()
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                layers = [(np.frombuffer(x["nodes"], np.int32), np.frombuffer(x["links"], np.int32).reshape(-1, 2 * NEIGHBOURS)) for x in graph.as_py()]
                found = []
                wanted = _matrix(asked.values.field("vector"))
                for query, vector in zip(asked.values.field("id").to_pylist(), wanted, strict=True):
                    at = search(unit, layers, vector / np.linalg.norm(vector))
                    scores = matrix[at] @ vector / (np.linalg.norm(matrix[at], axis=1) * np.linalg.norm(vector))
                    near = [(-s, i, query) for s, node in zip(scores.tolist(), at, strict=True) for i in ids[node] if i != query]
                    found += heapq.nsmallest(k, near)
                scores, near, query = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(near, pa.int64()), pa.array([-s for s in scores], pa.float64())], ["query", "id", "score"])

    numbered = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = numbered.join(asked, ["length", "block"]).select("nodes", "layers", "queries").repartition(shards * blocks).mapInArrow(find, "query long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0")).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
