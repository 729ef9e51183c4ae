"""Probability of texts under a hashed maximum-entropy language model.

The model predicts each word, and the end of the text, from the word before it and
the one before that (a skip feature), both hashed to ``BUCKETS``.  The prediction is
factored: first the word's class by a softmax over the features' weights, then the
word by its share of the class.  The commonest words are classes of their own, the
others are classed by their last two bytes.  Words that training has not seen are one more class.

Training compares, for every feature and class, how often the class followed the
feature with how often the model expects it, over all training texts.  Tasks sum
these gradients, and each round moves the weights by their log ratio.

Word counts stay in a table.  Tasks hold the commonest words, a bounded number;
rarer ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, mixed, slices

BUCKETS = 1 << 12
ENDINGS = 31
# Single words, the end included, endings, and unknown words: 64 classes.
SINGLE = 32
CLASSES = SINGLE + ENDINGS + 1
# Most words that every task holds.
MOST_HELD = 500_000
ROUNDS = 2
END, START = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class Model:
    """What every task needs: held words (sorted by hash) with their counts and classes, and the weights."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    totals: np.ndarray
    prior: np.ndarray
    weights: np.ndarray
    n_tokens: int
    n_distinct: int

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Factors of each first and each second feature; after a pair, classes are as likely as the products of its factors."""
        return np.exp(self.prior + self.weights[0]), np.exp(self.weights[1])

    def log_sums(self) -> np.ndarray:
        """For each pair of features, the log of the sum that its products are divided by."""
        first, second = self.factors()
        return np.log(first @ second.T)

    def class_logs(self, features: np.ndarray, classes: np.ndarray | int, log_sums: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each class after its pair of features."""
        first, second = features
        return self.prior[classes] + self.weights[0][first, classes] + self.weights[1][second, classes] - log_sums[first, second]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the held words, and whether it is there."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return at, self.words[at] == tokens


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and ends, the class of their endings, their two features, and each text's first token."""
    folded = texts.folded()
    words = folded.words()
    last = folded.data[words.ends - 1].astype(np.uint64) * np.uint64(256) + folded.data[np.maximum(words.ends - 2, words.starts)]
    stops = words.first[1:]
    hashes, endings = np.insert(words.hashes(), stops, END), np.insert((mixed(last) % np.uint64(ENDINGS)).astype(np.int64), stops, 0)
    first = words.first + np.arange(len(words.first))
    features = np.full((2, len(hashes)), START)
    features[0, 1:], features[1, 2:] = hashes[:-1], hashes[:-2]
    features[0, first[:-1]] = START
    features[1, first[:-1]] = START
    second = first[:-1] + 1
    features[1, second[second < len(hashes)]] = START
    return hashes, endings, (mixed(features) % np.uint64(BUCKETS)).astype(np.int64), first


def count_words(texts: DataFrame) -> DataFrame:
    """(h, ending, c) of every distinct token of ``texts`` (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            h, e = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            values, at, counts = np.unique(h, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(e[at]), pa.array(counts)], ["h", "ending", "c"])

        for _, texts in slices(batches):
            held.append(tokens(texts)[:2])
            if sum(len(x[0]) for x in held) > 4_000_000:
                yield counted()
                held = []
        if held:
            yield counted()

    return texts.select("text").mapInArrow(run, "h long, ending long, c long").groupBy("h").agg(F.min("ending").alias("ending"), F.sum("c").alias("c"))


def fit(texts: DataFrame, counts: DataFrame) -> Model:
    """Train on ``texts`` (text), whose words ``counts`` has counted."""
    spark = texts.sparkSession
    sizes = counts.groupBy(F.floor(F.log2("c")).alias("size")).agg(F.count("*").alias("n"), F.sum("c").alias("c"), F.count_if(F.col("c") == 1).alias("once")).toPandas().sort_values("size", ascending=False)
    n_tokens, n_distinct, once = int(sizes["c"].sum()), int(sizes["n"].sum()), int(sizes["once"].sum())
    fits = sizes["size"][sizes["n"].cumsum() <= MOST_HELD]
    held = counts.where(F.col("c") >= 2.0 ** (int(fits.min()) if len(fits) else 63)).toPandas().sort_values(["c", "h"], ascending=[False, True])
    held["class"] = held["ending"] + SINGLE
    held.iloc[:SINGLE, held.columns.get_loc("class")] = np.arange(min(SINGLE, len(held)))
    totals = np.zeros(CLASSES)
    for row in counts.groupBy("ending").agg(F.sum("c").alias("c")).collect():
        totals[SINGLE + row.ending] += row.c
    single = held.iloc[:SINGLE]
    np.subtract.at(totals, SINGLE + single["ending"].to_numpy(), single["c"].to_numpy())
    totals[single["class"]] = single["c"]
    totals[-1] = max(1, once)  # as many words are new as were seen once
    held["h"] = held["h"].astype(np.int64).to_numpy().view(np.uint64)
    held = held.sort_values("h")
    prior = np.log(np.maximum(totals, 1e-3) / max(1.0, totals.sum()))
    model = Model(*(np.append(held[c].to_numpy(), last) for c, last in (("h", np.uint64(2**64 - 1)), ("c", 0), ("class", CLASSES - 1))), totals, prior.astype(np.float32), np.zeros((2, BUCKETS, CLASSES), np.float32), n_tokens, n_distinct)
    for _ in range(ROUNDS):
        model = replace(model, weights=model.weights + _step(spark, texts, model))
    return model


def _step(spark: SparkSession, texts: DataFrame, model: Model) -> np.ndarray:
    """Log ratio of observed to expected classes after each feature, half for each of the two features."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        seen, pairs = np.zeros((2, BUCKETS * CLASSES), np.float32), np.zeros(BUCKETS * BUCKETS, np.int32)
        for _, texts in slices(batches):
            words, endings, features, _ = tokens(texts)
            at, held = model.look_up(words)
            classes = np.where(held, model.classes[at], SINGLE + endings)
            for i in range(2):
                seen[i] += np.bincount(features[i] * CLASSES + classes, minlength=BUCKETS * CLASSES)
            found, counts = np.unique(features[0] * BUCKETS + features[1], return_counts=True)
            pairs[found] += counts.astype(np.int32)
        # Expected classes depend on the pair of features alone, so they follow from the counts of pairs.
        first, second = model.factors()
        share = first @ second.T
        np.divide(pairs.reshape(share.shape), share, out=share, casting="unsafe")
        expected = np.stack([first * (share @ second), second * (share.T @ first)])
        made = np.stack([seen.reshape(expected.shape), expected], axis=2).reshape(2 * BUCKETS, -1)
        used = np.flatnonzero(made.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([made[i].tobytes() for i in used], pa.binary())], ["row", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = rows.groupby("row")["sums"].agg(lambda each: sum(np.frombuffer(x, np.float32).astype(np.float64) for x in each).tobytes())
        return total.reset_index()

    sums = texts.select("text").mapInArrow(run, "row long, sums binary").groupBy(F.expr("row % 64")).applyInPandas(add, "row long, sums binary")
    step = np.zeros((2 * BUCKETS, CLASSES), np.float32)
    for row in sums.collect():
        seen, expected = np.frombuffer(row.sums, np.float64).reshape(2, CLASSES)
        smooth = 20 * np.exp(model.prior)
        step[row.row] = 0.5 * np.log((seen + smooth) / (expected + smooth))
    sent.destroy()
    step[:, -1] = 0
    return step.reshape(2, BUCKETS, CLASSES)


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of ``docs`` (id long, text) by the model and by smoothed word counts.

    Returns for every row id, n_tokens, n_known, base and score.  A null text counts as empty and has only its end.
    Each row is scored by itself, also if its id is null or repeats; an empty table gives an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        log_sums = model.log_sums()
        for batch, texts in slices(batches):
            words, endings, features, first = tokens(texts)
            at, held = model.look_up(words)
            classes = np.where(held, model.classes[at], SINGLE + endings)
            of_class = model.class_logs(features, classes, log_sums) / np.log(10)
            counts = np.where(held, model.counts[at], 1)
            base = np.where(held, np.log10(counts + 1) - log_total, 0)
            by_model = np.where(held, of_class + np.log10(counts / np.maximum(model.totals[classes], 1)), 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (held.astype(np.int64), base, by_model)]
            rare = np.flatnonzero(~held)
            of_new = model.class_logs(features[:, rare], CLASSES - 1, log_sums) / np.log(10)
            within = np.searchsorted(rare, first)
            entries = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(of_class[rare] - np.log10(np.maximum(model.totals[classes[rare]], 1))), pa.array(of_new)], ["h", "known", "new"])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(within.astype(np.int32)), entries)], ["id", "n_tokens", "n_known", "base", "score", "rare"])

    rows = docs.select("id", "text").mapInArrow(run, "id long, n_tokens long, n_known long, base double, score double, rare array<struct<h: long, known: double, new: double>>")
    # Rows are numbered once they have been scored, as their ids may be null or repeat.
    rows = Scratch(docs.sparkSession).save(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.inline("rare")).join(counts.select("h", "c"), "h", "left")
    rare = rare.groupBy("row").agg(F.count("c").alias("k"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1) - log_total).alias("b"), F.sum(F.when(F.col("c").isNull(), F.col("new")).otherwise(F.col("known") + F.log10("c"))).alias("s"))
    total = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.drop("rare").join(rare, "row", "left").select("id", "n_tokens", total("n_known", "k"), total("base", "b"), total("score", "s"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("id"), "text")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = docs.where(~held_out)
    counts = Scratch(spark).save(count_words(texts))
    model = fit(texts, counts)
    return score(docs, counts, model).select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
