"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson variable says whose mean is the
repetition rate of its source: the source's share of the target over its share
of the input.  The variable is the inverse of the distribution function at a
number that the document's id and the seed determine, so a task that runs again
repeats the same documents.  The copies of all sources are then shuffled
globally, by a hash of id and copy number.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm.names import neutral

# Up to so many sources the table of their rates is broadcast.
FEW_SOURCES = 10_000


def poisson_steps(rate: float) -> np.ndarray:
    """Values of the Poisson distribution function at 0, 1, 2, ..., until only 1e-16 is left."""
    if rate <= 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 40))
    logs = k * np.log(rate) - rate - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    steps = np.cumsum(np.exp(logs))
    return steps[:np.searchsorted(steps, 1 - 1e-16) + 1]


def replicated(docs: DataFrame, weights: Mapping[str | None, float] | None = None, size: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source and any other columns), each row repeated by chance, in shuffled order.

    ``weights`` gives each source's part of the result, in any unit; a source that it
    does not name is left out.  Without it all sources weigh the same.  ``size`` is the
    expected number of rows, by default as many as there are.  A null source is a
    source of its own.  The last column, ``copy``, counts a row's copies from 1 and replaces any
    column of that name.  Rows that repeat a doc_id are drawn alike.  An empty table gives an empty one."""
    spark, docs = docs.sparkSession, docs.drop("copy")
    names, docs = docs.columns, neutral(docs, "doc_id", "source")
    sources = docs.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_n"))
    if weights is None:
        sources = sources.withColumn("_weight", F.lit(1.0))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_named string, _weight double")
        sources = sources.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_named"))).drop("_named")
    n_sources, total_weight, total = sources.agg(F.count("*"), F.sum("_weight"), F.sum("_n")).first()
    rate = F.col("_weight") / F.lit(total_weight or 1.0) * F.lit(float(size if size is not None else docs.count() if weights else total or 0)) / F.col("_n")

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"_source": frame["_source"], "_steps": [poisson_steps(r) for r in frame["_rate"]]})

    source_type = sources.schema["_source"].dataType.simpleString()
    rates = sources.select("_source", rate.alias("_rate")).mapInPandas(steps, f"_source {source_type}, _steps array<double>")
    if n_sources <= FEW_SOURCES:
        rates = F.broadcast(rates)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_chance")))
    drawn = docs.withColumn("_chance", chance).join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies).where("_copies > 0")
    drawn = drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
    return drawn.orderBy(F.xxhash64("copy", "doc_id", F.lit(seed + 1))).toDF(*names, "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All sources of the documents in equal parts: the columns of documents and the copy number, shuffled."""
    return replicated(spark.read.parquet(f"{folder}/documents.parquet"))
