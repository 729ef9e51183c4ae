"""Toxicity of texts by logistic regression, trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them; each
counts once per text.  FTRL-proximal keeps a learning rate for every weight and
an L1 penalty that leaves most of them at zero, so that the model is a short
list of hashes and weights, small enough for every task.

Training takes a bounded number of labelled texts (``MOST_LABELLED``), dealt over
a few shards.  Each round, every shard continues from the shared state and the
results are averaged.  Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from opsready.llm.textarrays import Texts, mixed, slices

# Bits of a feature's hash; long texts have tens of thousands of features, so this is far more than the model keeps.
HASH_BITS = 40
# Most labelled texts that training uses.
MOST_LABELLED = 12_000
SHARD_TEXTS = 1500
# A feature must occur in so many texts of a shard to get a weight there.
LEAST_TEXTS = 4
# Rounds of averaging, and passes over a shard in each.
ROUNDS = 2
EPOCHS = 4
# Stands for the bias among the features' hashes.
BIAS = -1


@dataclass(frozen=True)
class Ftrl:
    """Step size and penalties of the optimiser."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        active = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -active / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature hash, in ascending order of hash, and the bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability that each text is toxic."""
        hashes, owners = features(texts)
        total = np.full(len(texts.offsets) - 1, self.bias)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            own, found = owners[hit], at[hit]
            _, once = np.unique(own * len(self.hashes) + found, return_index=True)
            total += np.bincount(own[once], self.weights[found[once]], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all features of the texts, repeats included, and the text that each belongs to."""
    words = texts.folded().words()
    h = words.hashes()
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    made, owners = [h], [owner]
    for gap, salt in ((1, 3), (2, 5)):
        same = owner[gap:] == owner[:-gap]
        made.append(mixed(h[:-gap] * np.uint64(salt) + h[gap:])[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(made) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(owners)


def fit(docs: DataFrame, labels: DataFrame, ftrl: Ftrl = Ftrl()) -> Model:
    """Train on the texts of ``docs`` (key, text) that have a label 0 or 1 in ``labels`` (key, label).

    At most ``MOST_LABELLED`` labels are used: those whose keys have the smallest
    hashes, whatever the order or partitioning of the rows.  Rows with a null
    label or key are left out.  Without any labelled text the model scores 0.5."""
    order = F.xxhash64("key", F.lit(17))
    chosen = labels.where(F.col("label").isin(0, 1) & F.col("key").isNotNull()).orderBy(order, "key").limit(MOST_LABELLED)
    shards = max(1, round(chosen.count() / SHARD_TEXTS))
    sample = docs.select("key", "text").join(F.broadcast(chosen), "key")
    sample = sample.select(F.pmod(order, F.lit(shards)).cast("int").alias("shard"), order.alias("at"), "text", F.col("label").cast("int").alias("label"))

    sample = sample.persist()
    state = pd.DataFrame({"feature": np.zeros(0, np.int64), "z": np.zeros(0), "n": np.zeros(0)})
    for _ in range(ROUNDS):
        sent = sample.sparkSession.sparkContext.broadcast(state)

        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("at", ignore_index=True)
            vectors = []
            for batch, texts in slices([pa.RecordBatch.from_pandas(rows[["text"]])]):
                hashes, owners = features(texts)
                vectors += [np.unique(hashes[owners == i]) for i in range(batch.num_rows)]
            found, texts = np.unique(np.concatenate(vectors), return_counts=True)
            found = np.append(BIAS, found[texts >= LEAST_TEXTS])
            known = sent.value.set_index("feature").reindex(found).fillna(0.0)
            z, n = known["z"].to_numpy().copy(), known["n"].to_numpy().copy()
            known_features = []
            for own in vectors:
                at = np.minimum(np.searchsorted(found, own), len(found) - 1)
                known_features.append(np.append(0, at[found[at] == own]))
            for at, label in list(zip(known_features, rows["label"], strict=True)) * EPOCHS:
                w = ftrl.weights(z[at], n[at])
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ftrl.alpha * w
                n[at] += g * g
            return pd.DataFrame({"feature": found, "z": z - known["z"].to_numpy(), "n": n - known["n"].to_numpy()})

        steps = sample.groupBy("shard").applyInPandas(train, "feature long, z double, n double")
        mean = steps.groupBy("feature").agg((F.sum("z") / shards).alias("z"), (F.sum("n") / shards).alias("n")).toPandas()
        state = pd.concat([state, mean]).groupby("feature", as_index=False).sum()
        sent.destroy()
    sample.unpersist()
    state["w"] = ftrl.weights(state["z"].to_numpy(), state["n"].to_numpy())
    kept = state[(state["feature"] != BIAS) & (state["w"] != 0)].sort_values("feature")
    return Model(kept["feature"].to_numpy(), kept["w"].to_numpy(), float(state.loc[state["feature"] == BIAS, "w"].sum()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text and any other columns) with a last column ``toxicity``, from 0 to 1.

    A null text counts as empty.  A column of that name in ``docs`` is replaced."""
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield batch.append_column("toxicity", pa.array(model.scores(texts)))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that training leaves out, by its key's checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(key, label) of the toxicity labels that are not held out; of repeated keys the higher label."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id", 5, 0))
    return labels.groupBy(F.col("doc_id").alias("key")).agg(F.max("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit(docs.withColumnRenamed("doc_id", "key"), training_labels(spark, folder)))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
