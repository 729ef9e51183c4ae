"""Token ids of documents, in compressed files that many tasks can decode at once.

A file holds the ids of consecutive documents, coded by a static range
asymmetric numeral system.  One frequency table serves the whole file.  The ids
are cut into blocks of ``BLOCK`` that are coded independently, each by ``LANES``
interleaved coders.  For every block the file keeps a checkpoint (where its words
start, the coders' states) and a checksum of its ids, so a reader can start at any block.

Layout, little-endian: the counts (header of six unsigned 64-bit numbers: magic,
ids, documents, symbols, blocks, words), then doc ids, doc lengths, symbols, frequencies,
block word counts, block checksums, states and words, each as one array.

Files are stored as rows of a Parquet table (part, segment, first document, ids, file), which
Spark commits as a whole whatever the storage.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready.llm.scratch import Scratch
from opsready.llm.textarrays import Texts, slices, span_hashes

MAGIC = 0x31304E4152
SCALE_BITS = 20
BLOCK, LANES = 1 << 15, 32
LOW = np.uint64(1 << 31)
# A file is closed when it holds so many ids; documents are not split between files.
FILE_IDS = 1 << 21
# Most pieces of text whose ids a task remembers.
MOST_PIECES = 1_000_000


class Encoder:
    """Ids of texts from the tokenizers library.

    The tokenizer never joins characters across the start of a run of white
    space, so a text is encoded piece by piece: white space and the word after it.
    Each piece goes through the library once and is remembered by its hash."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the number of each text's ids."""
        data = texts.data
        starts, first = _pieces(texts)
        ends = np.append(starts[1:], len(data))
        keys = span_hashes(texts.prefix_hashes(), starts, ends)
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool) if not len(self.keys) else self.keys[np.minimum(at, len(self.keys) - 1)] != distinct
        if new.any():
            whole = data.tobytes()
            made = self.tokenizer.encode_batch_fast([whole[starts[i]:ends[i]].decode() for i in example[new]], add_special_tokens=False)
            made = [e.ids for e in made]
            lengths = np.array([len(x) for x in made], np.int64)
            self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, np.array([i for x in made for i in x], np.uint32)])
        at = np.searchsorted(self.keys, distinct)[which]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        per_text = np.diff(np.append(0, ends)[first])
        if len(self.keys) > MOST_PIECES:
            self._forget()
        return ids, per_text


@lru_cache(maxsize=2)
def encoder_for(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so that pieces are remembered from task to task."""
    return Encoder(path)


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and the first piece of each text."""
    data, white = texts.data, texts.white()
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64)
    starts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    # White space outside ASCII belongs to the same run: no piece starts after it.
    one, two, three = (data[np.maximum(starts - i, 0)] for i in (1, 2, 3))
    other = (one >= 0x1C) & (one <= 0x1F) | (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three == 0xE1) & (two == 0x9A) | (three == 0xE2) & ((two == 0x80) | (two == 0x81)) | (three == 0xE3) & (two == 0x80)
    begins = np.zeros(len(data), bool)
    begins[starts[~other]] = True
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, texts.offsets)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 each and 2 ** SCALE_BITS together."""
    symbols, counts = np.unique(ids, return_counts=True)
    scaled = np.maximum(1, counts * ((1 << SCALE_BITS) - len(symbols)) // counts.sum())
    scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One file of the ids (at least one) of some documents."""
    symbols, freqs = frequencies(ids)
    freq, start = freqs.astype(np.uint64), np.concatenate([[0], np.cumsum(freqs)[:-1]]).astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    filled = np.full(blocks * BLOCK, symbols[np.argmax(freqs)], np.uint32)
    filled[:len(ids)] = ids
    sums = np.array([zlib.crc32(block) for block in filled.reshape(blocks, BLOCK)], np.uint32)
    coded = np.searchsorted(symbols, filled).reshape(blocks, BLOCK // LANES, LANES)
    state = np.full((blocks, LANES), LOW, np.uint64)
    sent, words = np.zeros(coded.shape, bool), np.zeros(coded.shape, np.uint32)
    for step in range(BLOCK // LANES - 1, -1, -1):
        f, s = freq[coded[:, step]], start[coded[:, step]]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        sent[:, step], words[:, step] = full, state & np.uint64(0xFFFFFFFF)
        state = np.where(full, state >> np.uint64(32), state)
        state = (state // f << np.uint64(SCALE_BITS)) + state % f + s
    counts = sent.sum(axis=(1, 2)).astype(np.uint64)
    header = np.array([MAGIC, len(ids), len(doc_ids), len(symbols), blocks, counts.sum()], np.uint64)
    return b"".join(x.tobytes() for x in (header, doc_ids.astype(np.int64), lengths.astype(np.uint64), symbols, freqs, counts, sums, state, words[sent]))


def unpack(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, doc ids and lengths of a file; a ValueError if it is damaged."""
    magic, n, docs, symbols, blocks, words = np.frombuffer(file, np.uint64, 6).tolist()
    sizes = [(np.int64, docs), (np.uint64, docs), (np.uint32, symbols), (np.uint32, symbols), (np.uint64, blocks), (np.uint32, blocks), (np.uint64, blocks * LANES), (np.uint32, words)]
    if magic != MAGIC or len(file) != 48 + sum(np.dtype(kind).itemsize * count for kind, count in sizes):
        raise ValueError("not a token file, or cut short")
    parts, at = [], 48
    for kind, count in sizes:
        parts.append(np.frombuffer(file, kind, count, at))
        at += parts[-1].nbytes
    doc_ids, lengths, symbols, freqs, counts, sums, state, words = parts
    slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), freqs)
    freq, start = freqs.astype(np.uint64), np.concatenate([[0], np.cumsum(freqs)[:-1]]).astype(np.uint64)
    state, at = state.reshape(blocks, LANES), (np.cumsum(counts) - counts).astype(np.int64)
    words = np.append(words, np.uint32(0))
    ids = np.empty((blocks, BLOCK // LANES, LANES), np.uint32)
    for step in range(BLOCK // LANES):
        low = state & np.uint64((1 << SCALE_BITS) - 1)
        coded = slot[low]
        ids[:, step] = symbols[coded]
        state = freq[coded] * (state >> np.uint64(SCALE_BITS)) + low - start[coded]
        short = state < LOW
        place = at[:, None] + np.cumsum(short, axis=1) - short
        state = np.where(short, state << np.uint64(32) | words[np.minimum(place, len(words) - 1)], state)  # a damaged file may ask for more
        at = at + short.sum(axis=1)
    if any(zlib.crc32(block) != s for block, s in zip(ids.reshape(blocks, BLOCK), sums.tolist(), strict=True)):
        raise ValueError("checksum of a block does not match")
    return ids.reshape(-1)[:n], doc_ids, lengths


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, order: str = "doc_id") -> None:
    """Write the ids of ``docs`` (doc_id long, text) to ``path``, in ascending order of the column ``order``.

    ``end_id`` follows every document.  A null text counts as empty; rows with a null doc_id are left out;
    rows that are equal in ``order`` follow one another.  The whole table is replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, held, size = encoder_for(tokenizer), TaskContext.get().partitionId(), 0, [], 0

        def file() -> pa.RecordBatch:
            ids, doc_ids, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_pydict({"part": [part], "segment": [segment], "first_doc": [int(doc_ids[0])], "n_ids": [len(ids)], "file": [pack(ids, doc_ids, lengths)]})

        for batch, texts in slices(batches):
            ids, lengths = encoder.encode(texts)
            held.append((np.insert(ids, np.cumsum(lengths), end_id), batch.column("doc_id").to_numpy(), lengths + 1))
            size += len(held[-1][0])
            if size >= FILE_IDS:
                yield file()
                segment, held, size = segment + 1, [], 0
        if held:
            yield file()

    docs = docs.where("doc_id is not null").select("doc_id", "text", F.col(order).alias("order")).repartitionByRange("order").sortWithinPartitions("order").drop("order")
    docs.mapInArrow(run, "part long, segment long, first_doc long, n_ids long, file binary").write.mode("overwrite").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids before the document, over all files."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = files.select("part", "segment", within.alias("within")).join(parts, "part").select("part", "segment", (F.col("before") + F.col("within")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, file in zip(*(batch.column(c) for c in ("part", "segment", "file")), strict=True):
                ids, doc_ids, lengths = unpack(file.as_py())
                ends = np.cumsum(lengths).astype(np.int64)
                begins = ends - lengths.astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"part": [part.as_py()] * len(ends), "segment": [segment.as_py()] * len(ends), "doc_id": doc_ids, "at": begins, "n_tokens": lengths.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())})

    docs = files.select("part", "segment", "file").mapInArrow(run, "part long, segment long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def byte_bpe_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_output(docs: DataFrame, order: str = "doc_id") -> DataFrame:
    """Write ``docs`` (doc_id, text), sorted by ``order``, as token files in the run's own folder and list what they hold of each document."""
    path = Scratch(docs.sparkSession).new_path()
    write_tokens(docs.withColumn("doc_id", F.col("doc_id").cast("long")), path, byte_bpe_path(), order=order)
    return read_documents(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents: doc_id, start, n_tokens, ids_crc32."""
    return token_output(spark.read.parquet(f"{folder}/documents.parquet"))
