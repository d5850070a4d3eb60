"""Words and word shingles of Arrow text columns as 64-bit hashes.

All functions work on the UTF-8 bytes of a whole column at once, so no Python
string is made per word. A word is a run of bytes outside ``\\x20`` and
``\\x09-\\x0D``; the letters A-Z count as a-z. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes, to bound memory.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _stream(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_CODE = _stream(256, 11)
_PLACE_CODE = _stream(1 << 16, 23) | np.uint64(1)
_STEP_CODE = _stream(64, 37) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each row begins (one more than rows)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each (one row at least)."""
    for batch in batches:
        _, at = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of its first word for every row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    space = _SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[at[:-1][at[:-1] < len(data)]] = True
    after[at[1:][at[1:] > 0] - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    return start, end, np.searchsorted(start, at)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold: bool = True) -> np.ndarray:
    """One 64-bit hash per stretch of bytes, with ``fold`` blind to the case of A-Z."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum()), dtype=np.int64)
    inside = place + np.repeat(start - first, size)
    place -= np.repeat(first, size)
    letters = _LOWER[data[inside]] if fold else data[inside]
    codes = _BYTE_CODE[letters] * _PLACE_CODE[place & 0xFFFF]
    return mix(np.add.reduceat(codes, first) + size.astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``width`` words.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    n = len(hashes) - width + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        runs += hashes[k:k + n] * _STEP_CODE[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        else:
            part = hashes[a:b] * _STEP_CODE[:b - a]
            sets.append(mix(part.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else part)
    return sets
