"""Words of whole texts as NumPy arrays, straight from Arrow string columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return, i.e. a match of `[^\\x20\\x09-\\x0D]+`. Words are held as positions in the
column's own byte buffer and as 64-bit hashes; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: An odd number and its inverse modulo 2**64, for positional hashing of bytes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
#: Texts are worked on in chunks of about so many bytes, so that the arrays stay in cache.
CHUNK_BYTES = 1 << 19


class Words(NamedTuple):
    """Words of a chunk of documents: byte ranges, hashes, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each value; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents that together hold about `size` bytes each."""
    start, n = 0, len(bounds) - 1
    while start < n:
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse up to n, kept for the next chunk."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for factor in (BASE, BASE_INVERSE):
            steps = np.full(max(n, 2 * CHUNK_BYTES), factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def words_of(data: np.ndarray, bounds: np.ndarray, blank: np.ndarray = BLANK, opening: int = 0) -> Words:
    """Find and hash the words of documents that lie one after another in `data`.

    `blank` tells which bytes part words. With `opening`, only so many first bytes are hashed.
    """
    size = len(data)
    solid = ~blank[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:size]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:size]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _power_tables(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
    to = np.minimum(ends, starts + opening) if opening else ends
    hashes = mix((total[to] - total[starts]) * down[starts] + (to - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n consecutive values; positions past the last run are cut off."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = (out + hashes[k : len(hashes) - n + 1 + k]) * np.uint64(BASE) + np.uint64(k + 1)
        out ^= out >> np.uint64(29)
    return mix(out)
