"""Counting quotient filters that keep packed word-id phrases without loss.

A phrase is an array of word ids. As many ids as fit are packed into one 64-bit
number, further ones into more. The first number is permuted within its bits,
so that keys spread evenly, and the permutation can be undone. Its upper bits
are the quotient, which is not stored: two bit maps tell which quotients occur
and where the entries of one end. The other bits are stored in full, so a
filter lists exactly the phrases that went in, each with its count.
"""

from __future__ import annotations

import struct

import numpy as np

from cropsignal.llm.wordhash import mix

_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HEAD = struct.Struct("<qqq")


class Packing:
    """How phrases of ``length`` ids below 2 ** ``bits`` become 64-bit numbers and back."""

    def __init__(self, length: int, bits: int):
        self.bits, self.length = bits, length
        self.each = min(length, 64 // bits)
        self.parts = -(-length // self.each)
        #: Bits of every number; the last one may hold fewer ids.
        self.width = [bits * min(self.each, length - k * self.each) for k in range(self.parts)]
        self.mask = np.uint64((1 << self.width[0]) - 1)
        self.half = np.uint64(-(-self.width[0] // 2))

    def _salt(self, rest: list[np.ndarray]) -> np.ndarray:
        salt = np.uint64(0)
        for part in rest[::-1]:
            salt = mix(part ^ salt)
        return salt

    def pack(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """The numbers of phrases given as one array of ids for each place."""
        parts = []
        for k in range(self.parts):
            number = np.zeros(len(columns[0]), np.uint64)
            for ids in columns[k * self.each:(k + 1) * self.each]:
                number = number << np.uint64(self.bits) | ids.astype(np.uint64)
            parts.append(number)
        key = (parts[0] ^ self._salt(parts[1:])) & self.mask
        for factor in _FACTORS:
            key ^= key >> self.half
            key = key * np.uint64(factor) & self.mask
        return [key ^ key >> self.half, *parts[1:]]

    def unpack(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of packed phrases, one row for each."""
        key = parts[0] ^ parts[0] >> self.half
        for factor in _FACTORS[::-1]:
            key = key * np.uint64(pow(factor, -1, 1 << 64)) & self.mask
            key ^= key >> self.half
        parts = [(key ^ self._salt(parts[1:])) & self.mask, *parts[1:]]
        ids, low = np.empty((len(key), self.length), np.int64), np.uint64((1 << self.bits) - 1)
        for k in range(self.length - 1, -1, -1):
            part = k // self.each
            ids[:, k] = parts[part] & low
            parts[part] = parts[part] >> np.uint64(self.bits)
        return ids


def counted(parts: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed counts, and which of them each given key is.

    The sort is one that merges, so keys from several sorted filters cost little more than a merge.
    """
    order = np.argsort(parts[0], kind="stable") if len(parts) == 1 else np.lexsort(parts[::-1])
    parts = [part[order] for part in parts]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([part[1:] != part[:-1] for part in parts], axis=0)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    total = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return [part[first] for part in parts], total, which


def write(packing: Packing, parts: list[np.ndarray], counts: np.ndarray, prefix: int) -> bytes:
    """The filter of distinct keys in order, whose first ``prefix`` bits are equal."""
    n, width = len(counts), packing.width[0] - prefix
    size = min(max(n.bit_length() - 1, 0), width)
    low = width - size
    quotient = (parts[0] >> np.uint64(low)).astype(np.int64) & (1 << size) - 1
    used = np.zeros(1 << size, bool)
    used[quotient] = True
    last = np.append(quotient[1:] != quotient[:-1], True)
    top = int(parts[0][0]) >> width if prefix else 0
    blocks = [_HEAD.pack(n, size, top), np.packbits(used).tobytes(), np.packbits(last).tobytes()]
    for part, bits in zip([parts[0] & np.uint64((1 << low) - 1), *parts[1:]], [low, *packing.width[1:]]):
        blocks.append(part.astype("<u8").view(np.uint8).reshape(n, 8)[:, :-(-bits // 8)].tobytes())
    # A count takes one byte; greater ones follow in full.
    blocks += [np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()]
    return b"".join(blocks)


def read(packing: Packing, data: bytes, prefix: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys and counts of a filter."""
    n, size, top = _HEAD.unpack_from(data)
    at, width = _HEAD.size, packing.width[0] - prefix
    low = width - size

    def take(count: int) -> np.ndarray:
        nonlocal at
        at += count
        return np.frombuffer(data, np.uint8, count, at - count)

    used = np.flatnonzero(np.unpackbits(take(-(-(1 << size) // 8)), count=1 << size))
    last = np.unpackbits(take(-(-n // 8)), count=n)
    quotient = used[np.cumsum(last) - last].astype(np.uint64)
    parts = []
    for bits in [low, *packing.width[1:]]:
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :-(-bits // 8)] = take(n * -(-bits // 8)).reshape(n, -1)
        parts.append(wide.view("<u8").reshape(n).astype(np.uint64))
    parts[0] |= quotient << np.uint64(low)
    if prefix:
        parts[0] |= np.uint64(top << width)
    counts = take(n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", -1, at)
    return parts, counts
