"""Documents whose word n-gram sets overlap, by a blocked sparse matrix product.

The incidence matrix has a row for each distinct n-gram set and a column for
each n-gram.  Two rows can reach the wanted Jaccard similarity only if they meet
in a column among the first few of both, in one fixed order of all columns; how
few follows from their sizes.  Very common n-grams come last in the order.

Columns with the same smallest row make one block, so rows that share many
columns meet once or twice.  Rows whose sizes or parity sketches rule out every
partner in a block leave it.  The rows that stay bring their whole sets, and the
product of the block with its transpose counts the n-grams that each two of them share.

A block hands on no pairs: only the number of links of each row, and as many
links as connect its rows.  Near misses and large groups of near copies therefore
cost comparisons within a task, but no rows between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm.components import connected_components
from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, mixed, run_hashes, slices

# Rows that one task compares at once; a larger block is cut, and each part meets every other.
BLOCK_ROWS = 2048
# n-grams of such a part, unless a single text has more.
BLOCK_NGRAMS = 1 << 22
# Columns that are multiplied at once, as one dense matrix.
DENSE_COLUMNS = 2048
# n-grams in at least this share of documents come last in the order.
COMMON_SHARE = 0.001
# Most n-grams that are treated as common; which ones these are changes the work, never the result.
MOST_COMMON = 1 << 19


def ngram_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct word n-grams of each text; with fewer than n words, the whole text is one."""
    words = texts.folded().words()
    hashes = words.hashes()
    runs, first = run_hashes(hashes, n), words.first.tolist()
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = runs[a:b - n + 1] if b - a >= n else run_hashes(hashes[a:b], b - a)[:b > a]
        own = np.sort(own)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrays as one list column."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), kind))


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Hashes of the n-grams found in a large share of ``docs`` (text), sorted.

    What is common overall is common in some block of documents; only such
    n-grams leave a task, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def found() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(8, COMMON_SHARE * rows)
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["h", "c"])

        for _, texts in slices(batches):
            sets = ngram_sets(texts, n)
            held, rows = held + [np.concatenate(sets)], rows + len(sets)
            if sum(map(len, held)) > 4_000_000:
                yield found()
                held, rows = [], 0
        if held:
            yield found()

    total = docs.count()
    often = docs.select("text").mapInArrow(count, "h long, c long").groupBy("h").agg(F.sum("c").alias("c"))
    top = often.where(F.col("c") >= max(8, COMMON_SHARE * total)).orderBy(F.desc("c"), "h").limit(MOST_COMMON)
    return np.sort(np.array([r.h for r in top.select("h").toLocalIterator()], np.int64).view(np.uint64))


def _sketch(ngrams: np.ndarray) -> bytes:
    """Parity of the number of n-grams that fall on each bit; two to four bits for an n-gram."""
    bits = max(64, 1 << (2 * len(ngrams) - 1).bit_length())
    counts = np.bincount((ngrams >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _near(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which rows of a block may reach the similarity, as a symmetric matrix.

    Two sets differ in at least as many n-grams as their sketches in bits, at the length of the shorter."""
    near = np.zeros((len(sizes), len(sizes)), bool)
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        own = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        folded = np.zeros((len(own), length // 8), np.uint64)
        for k, i in enumerate(own):
            bits = np.frombuffer(sketches[i], np.uint64)
            folded[k] = bits if lengths[i] == length else bits[:length // 8] ^ bits[length // 8:]
        for k in np.flatnonzero(lengths[own] == length):
            i, total = own[k], sizes[own] + sizes[own[k]]
            differ = np.bitwise_count(folded ^ folded[k]).sum(axis=1, dtype=np.int64)
            fits = 100 * np.minimum(sizes[own], sizes[i]) >= percent * np.maximum(sizes[own], sizes[i])
            close = own[fits & (differ * (100 + percent) <= (100 - percent) * total)]
            near[i, close] = near[close, i] = True
    np.fill_diagonal(near, False)
    return near


def _connecting(near: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Edges of trees that connect all rows which ``near`` connects."""
    waiting = near.any(axis=1)
    while waiting.any():
        queue = [int(np.argmax(waiting))]
        waiting[queue[0]] = False
        while queue and waiting.any():
            found = np.flatnonzero(near[queue[0]] & waiting)
            waiting[found] = False
            yield queue.pop(0), found
            queue.extend(found.tolist())


def _digest(ngrams: np.ndarray) -> bytes | None:
    return np.array([ngrams.sum(), mixed(ngrams).sum()], np.uint64).tobytes() if len(ngrams) else None


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The n-grams that each two of ``sets`` share, as a symmetric matrix with a zero diagonal.

    Columns with few entries add one to each of their pairs; those with many are multiplied as dense matrices."""
    n = len(sets)
    common, row = np.zeros((n, n), np.int32), np.repeat(np.arange(n), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    counts = np.diff(first, append=len(flat))
    dense = counts > max(16, n // 10)
    after = np.repeat(first + counts, counts) - np.arange(len(flat)) - 1
    at, step = np.flatnonzero((after > 0) & ~np.repeat(dense, counts)), 1
    while len(at):
        np.add.at(common.reshape(-1), row[at] * n + row[at + step], 1)
        step += 1
        at = at[after[at] >= step]
    common += common.T
    for k in range(0, int(dense.sum()), DENSE_COLUMNS):
        columns = np.flatnonzero(dense)[k:k + DENSE_COLUMNS]
        entries = np.zeros((n, len(columns)), np.float32)
        for c, column in enumerate(columns):
            entries[row[first[column]:first[column] + counts[column]], c] = 1
        common += (entries @ entries.T).astype(np.int32)
    np.fill_diagonal(common, 0)
    return common


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each part of a block, which arrive one after another, as one batch; single rows meet nothing."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("block", "p", "q")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            key = keys[:, a].tolist()
            if key != last and held:
                if sum(map(len, held)) > 1:
                    yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if sum(map(len, held)) > 1:
        yield pa.concat_batches(held)


def _meeting(block: pa.RecordBatch) -> np.ndarray:
    """Which rows are to be compared here: within one part all, between two parts those of different parts."""
    own = block.column("own").to_numpy()
    if block.column("p")[0] == block.column("q")[0]:
        return ~np.eye(len(own), dtype=bool)
    return own[:, None] != own


def _candidates(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows that may reach the similarity with another one of their block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for block in _blocks(batches):
            near = _near(block.column("n").to_numpy(), block.column("sketch").to_pylist(), percent) & _meeting(block)
            if near.any():
                held.append(block.select(["block", "p", "q", "own", "id"]).filter(pa.array(near.any(axis=1))))
            if len(held) >= 1000:
                yield pa.concat_batches(held)
                held = []
        if held:
            yield pa.concat_batches(held)
    return run


def _with_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """n-gram sets instead of texts; a text that only shares its id with the wanted one is left out."""
    for batch, texts in slices(batches):
        sets = ngram_sets(texts, n)
        wanted = [_digest(s) == d for s, d in zip(sets, batch.column("digest").to_pylist(), strict=True)]
        yield batch.drop_columns(["text"]).append_column("ngrams", _lists(sets, pa.int64())).filter(pa.array(wanted, pa.bool_()))


def _linked(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per block the links (a, b) that connect its rows, and for each row (a = b) how many documents it links with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], [], []]

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(v).astype(np.int64)) for v in held], ["a", "b", "links"])

        for block in _blocks(_with_sets(batches, n)):
            ids = block.column("id").to_numpy()
            if (ids[1:] == ids[:-1]).any():  # repeated rows
                keys = list(zip(ids.tolist(), block.column("digest").to_pylist(), strict=True))
                block = block.filter(pa.array([k == 0 or keys[k] != keys[k - 1] for k in range(len(keys))]))
                ids = block.column("id").to_numpy()
            lists = block.column("ngrams")
            flat, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            sets = np.split(flat, ends[:-1])
            sizes, common, link = np.diff(ends, prepend=0).astype(np.int64), overlaps(sets), _meeting(block)
            for i, own in enumerate(common):
                link[i] &= (100 + percent) * own.astype(np.int64) >= percent * (sizes + sizes[i])
            # Rows that also meet in an earlier block have been compared there.
            earlier = block.column("earlier")
            blocks, row = earlier.flatten().to_numpy(), np.repeat(np.arange(len(ids)), earlier.value_lengths().to_numpy())
            order = np.argsort(blocks, kind="stable")
            for both in np.split(row[order], np.flatnonzero(np.diff(blocks[order])) + 1):
                if len(both) > 1:
                    link[np.ix_(both, both)] = False
            some = np.flatnonzero(link.any(axis=1))
            if len(some):
                edges = [(np.full(len(to), ids[i]), ids[to], np.zeros(len(to))) for i, to in _connecting(link)]
                for values, more in zip(held, zip(*edges, (ids[some], ids[some], link[some] @ block.column("copies").to_numpy()), strict=True), strict=True):
                    values.extend(more)
            if len(held[0]) > 10_000:
                yield found()
                held = [[], [], []]
        if held[0]:
            yield found()
    return run


def _rows(n: int, percent: int, common: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its set's size and digest and, given the common n-grams, its first entries and parity sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sets = ngram_sets(texts, n)
            sizes = np.array([len(s) for s in sets], np.int64)
            columns = {"id": batch.column("id"), "n": pa.array(sizes), "digest": pa.array([_digest(s) for s in sets], pa.binary())}
            if common is not None:
                prefixes, sketches = [], []
                for s in sets:
                    keep = len(s) + (-percent * len(s)) // 100 + 1 if len(s) else 0
                    if len(common):
                        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                        s = np.concatenate([s[common[at] != s], s[common[at] == s]])
                    prefixes.append(s[:keep])
                    sketches.append(_sketch(s))
                columns |= {"prefix": _lists(prefixes, pa.int64()), "sketch": pa.array(sketches, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def jaccard_classes(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Group ``docs`` (id long, text string) by word n-gram similarity.

    Texts are folded to lower case in A-Z and split at ASCII white space.  Two
    documents link when 100 * overlap >= percent * union of their n-gram sets.
    Returns for each row of ``docs``: id, n_ngrams (size of the set), component
    (smallest id reachable by links, itself included) and n_links (the other rows it links with, copies included).
    A null or blank text has an empty set and links with nothing.  Rows with a
    null id keep a null component and link nothing.  Rows that repeat an id are
    kept, each with the component of its own text.  An empty table gives an empty one."""
    scratch = Scratch(docs.sparkSession)
    common = common_ngrams(docs, n)
    known = docs.where("id is not null").select("id", "text")
    sets = known.mapInArrow(_rows(n, percent, common), "id long, n long, digest binary, prefix array<long>, sketch binary").where("n > 0")
    # One row for each distinct set: copies need no comparison.
    first = F.min_by(F.struct("n", "prefix", "sketch"), "id").alias("s")
    rows = scratch.save(sets.groupBy("digest").agg(first, F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "digest", "copies", "s.*"))
    links = scratch.save(_links(known, rows, n, percent, scratch))
    groups = connected_components(links.select("a", "b"), scratch)
    degree = links.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    names = rows.select("id", "digest", "copies").join(groups, "id", "left").join(degree, "id", "left")
    names = names.select("digest", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    members = docs.select("id", "text").mapInArrow(_rows(n, percent, None), "id long, n long, digest binary")
    return members.join(names, "digest", "left").select(
        "id", F.col("n").alias("n_ngrams"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
        F.when(F.col("id").isNotNull(), F.col("links")).otherwise(0).alias("n_links")).fillna(0, "n_links")


def _links(docs: DataFrame, rows: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all rows which are linked, and with a = b the number of ``links`` of a row in each block."""
    entries = rows.select("id", F.explode("prefix").alias("h"))
    columns = entries.groupBy("h").agg(F.min("id").alias("block"), F.count("*").alias("c")).where("c > 1").drop("c")
    shared = scratch.save(entries.join(columns, "h").select("block", "id").distinct())
    needed = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_NGRAMS)
    parts = shared.join(rows.select("id", "n"), "id").groupBy("block").agg(F.ceil(needed).alias("parts"))
    # Each part of a large block meets every part.
    cut = shared.join(parts, "block").withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cut = cut.select("id", "block", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).join(rows.select("id", "n", "sketch"), "id")
    place = ["block", "p", "q"]
    near = cut.repartition(*place).sortWithinPartitions(*place).mapInArrow(_candidates(percent), "block long, p long, q long, own long, id long")
    near = scratch.save(near)
    texts = near.groupBy("id").agg(F.collect_set("block").alias("blocks")).join(rows.select("id", "digest", "copies"), "id").join(docs, "id")
    full = near.join(texts, "id").withColumn("earlier", F.filter("blocks", lambda b: b < F.col("block"))).drop("blocks")
    return full.repartition(*place).sortWithinPartitions(*place, "id", "digest").mapInArrow(_linked(n, percent), "a long, b long, links long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, n_shingles, component_id, n_links."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("id"), "text")
    return jaccard_classes(docs).select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"), "n_links")
