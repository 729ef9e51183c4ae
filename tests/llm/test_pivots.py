"""Largest inner products against all pairs; the vectors are made up for the tests."""

import numpy as np
import pytest

from opsready.llm import pivots
from opsready.llm.pivots import largest_products

SCHEMA = "id long, vector array<long>, score string"


def by_all_pairs(rows, queries, k):
    found = {}
    for query, vector in queries:
        scores = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), i) for i, other in rows if i != query)
        found[query] = [(rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


def grouped(result):
    found = {}
    for r in result.orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append((r["rank"], r.id, r.score))
    return found


@pytest.mark.parametrize("block", [50, 8192])
def test_results_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (12, 8))
    vectors = np.floor(centres[rng.integers(0, 12, 900)] + rng.normal(0, 40, (900, 8))).astype(int).tolist()
    vectors[100:400] = [vectors[0]] * 300
    vectors[500:503] = [[0] * 8, [], [5000] * 3]
    rows = list(enumerate(vectors))
    odd = [(None, vectors[3], ""), (2000, None, ""), (2001, [1, None], ""), (7, vectors[7], "again")]
    docs = spark.createDataFrame([*((i, v, "") for i, v in rows), *odd], SCHEMA)
    expected = by_all_pairs(rows, rows[::20], 10)
    assert grouped(largest_products(docs, docs.where("id % 20 = 0"))) == expected


def test_few_and_no_vectors(spark):
    docs = spark.createDataFrame([(1, [3], ""), (2, [-4], "")], SCHEMA)
    assert grouped(largest_products(docs, docs)) == {1: [(1, 2, -12)], 2: [(1, 1, -12)]}
    assert largest_products(docs.where("id = 9"), docs).count() == largest_products(docs, docs.where("id = 9")).count() == 0


def test_scores_that_would_not_be_exact_are_refused(spark):
    docs = spark.createDataFrame([(1, [1 << 40], "")], SCHEMA)
    with pytest.raises(ValueError, match="exact"):
        largest_products(docs, docs)
