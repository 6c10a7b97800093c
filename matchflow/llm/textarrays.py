"""Whole Arrow columns of text as flat numpy arrays.

The operators that scan text in Python never loop over characters or words.
They view a batch of texts as one byte array with document offsets, find all
words at once, and hash byte or word spans through one prefix sum. Since UTF-8
marks every byte of a non-ASCII character with its top bit, word classes that
split on ASCII characters only can be decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer document makes a slice of its own.
SLICE_BYTES = 4 << 20

#: Hashes mixed at once.
BLOCK = 1 << 14

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) \
    + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def slices(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end)."""
    word = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    opens[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, inverse))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` positions."""
    up, down = _powers(1 << max(20, int(size - 1).bit_length()))
    return up[:size], down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the value."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of spans of ``symbols`` (bytes or 64-bit values), equal for equal spans."""

    def __init__(self, symbols: np.ndarray):
        values = _SYMBOLS[symbols] if symbols.dtype == np.uint8 else symbols | np.uint64(1)
        up, self.down = powers(len(symbols) + 1)
        self.total = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(values * up[:len(symbols)], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.down[starts])


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(symbols)(starts, ends)


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """:func:`span_hashes` of every run of ``length`` symbols, in blocks that fit a core's cache."""
    hasher = SpanHasher(symbols)
    found = hasher.total[length:] - hasher.total[:-length]
    for start in range(0, len(found), BLOCK):
        block = found[start:start + BLOCK]
        block[:] = mixed(block * hasher.down[start:start + len(block)])
    return found


def windows(counts_from: np.ndarray, length: int) -> np.ndarray:
    """First item of every run of ``length`` consecutive items that lies within one row.

    ``counts_from`` holds the index of each row's first item, and the total at the end.
    """
    total = int(counts_from[-1])
    if total < length:
        return np.zeros(0, np.int64)
    whole = np.ones(total - length + 1, bool)
    for back in range(1, length):
        cut = counts_from[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    return np.flatnonzero(whole)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a window of ``length`` items that begins at ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words at the given spans, in order, with one space between them."""
    raw = data.tobytes()
    return b" ".join([raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())])


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with the given columns set in place, or added at the end."""
    all_columns = dict(zip(batch.schema.names, batch.columns)) | columns
    return pa.RecordBatch.from_arrays(list(all_columns.values()), list(all_columns))
