"""Texts of an Arrow batch as flat numpy arrays: bytes, words and their hashes.

Operators that look at every word or byte of a corpus work on whole batches at
once.  A batch is cut into slices of about a megabyte, so that the working
arrays stay small whatever the batch size; a single longer text is a slice of
its own.  Words are runs of bytes other than the six ASCII white-space
characters.  Every hash is a function of the bytes alone, so equal words or
passages have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** i for i below n, modulo 2 ** 64; kept for the next slice unless it is unusually long."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


_PLAIN = _FOLD.copy()
_PLAIN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 0x20


class Texts:
    """The texts of one slice: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def folded(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_FOLD[self.data], self.offsets)

    def plain(self) -> Texts:
        """The same texts in lower case, with a space for each ASCII punctuation mark."""
        return Texts(_PLAIN[self.data], self.offsets)

    def white(self) -> np.ndarray:
        """Which bytes are ASCII white space."""
        return _WHITE[self.data]

    def words(self) -> Words:
        inside = ~self.white()
        joined = np.zeros(len(inside) + 1, bool)  # a word runs across the border before byte i
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def prefix_hashes(self) -> np.ndarray:
        return prefix_hashes(self.data)


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes or of word hashes, from which ``span_hashes`` takes that of any span."""
    values = _BYTE[symbols] if symbols.dtype == np.uint8 else symbols
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(symbols)), out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of the symbols from each start to its end."""
    inverse = _power(pow(_BASE, -1, 1 << 64), len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * inverse[starts])


class Words:
    """The words of a slice; those of text i are ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        self.texts, self.starts, self.ends, self.first = texts, starts, ends, first

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.prefix_hashes(), self.starts, self.ends)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive elements; the result is n - 1 shorter."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + size]
    return mixed(out)


def starts_within(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of n elements, by their first element, stay inside one text."""
    size = max(0, int(first[-1]) - n + 1)
    fits = np.ones(size, bool)
    for i in range(1, n):
        borders = first - i
        fits[borders[(borders >= 0) & (borders < size)]] = False
    return fits


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """A string column as bytes; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Each batch in slices of about ``most`` bytes of text, with their texts."""
    for batch in batches:
        texts, at = as_texts(batch.column(text)), 0
        while at < batch.num_rows:
            to = int(np.searchsorted(texts.offsets, texts.offsets[at] + most, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            offsets = texts.offsets[at:to + 1]
            yield batch.slice(at, to - at), Texts(texts.data[offsets[0]:offsets[-1]], offsets - offsets[0])
            at = to
