"""SuperMinHash signatures of many sets at once.

Every element visits the slots of the signature in its own random order; on
its j-th visit it offers ``j + r`` with a random ``r`` in [0, 1), and each slot
keeps the least offer. The ranks of one element are a permutation, hence
correlated, which lowers the variance of the similarity estimate below that of
independent hash functions. All elements of a block move from visit to visit
together, and a set stops as soon as its slots are filled: later visits could
only offer more.
"""

from __future__ import annotations

import numpy as np

from cropsignal.llm.wordhash import mix

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _salt(n: int) -> np.uint64:
    return np.uint64((n + 1) * _STEP & 0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """A (sets, slots) array of least offers; ``owner`` names the set of each element.

    An offer holds the visit in its upper and the random part in its lower 32
    bits. The slots of a set without elements hold the greatest value.
    """
    least = np.full(sets * slots, _EMPTY)
    base = owner.astype(np.int64) * slots
    order = None
    for visit in range(slots):
        if not len(elements):
            break
        draw = mix(elements + _salt(visit))
        pick = visit + (((draw >> _HALF) * np.uint64(slots - visit)) >> _HALF).astype(np.int64)
        if visit == 0:
            slot = pick
        else:
            row = np.arange(len(elements))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, visit]
        np.minimum.at(least, base + slot, (np.uint64(visit) << _HALF) | (draw & _LOW))
        open_sets = (least.reshape(sets, slots) == _EMPTY).any(axis=1)
        going = open_sets[base // slots]
        if visit == 0:
            elements, base, pick = elements[going], base[going], pick[going]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif going.sum() < 0.7 * len(going):
            elements, base, order = elements[going], base[going], order[going]
    return least.reshape(sets, slots)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A (sets, bands) array of 64-bit keys; equal keys mean ``rows`` equal slots in one band."""
    keys = np.empty((len(signature), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(signature), _salt(band))
        for row in range(rows):
            key = mix(key ^ signature[:, band * rows + row])
        keys[:, band] = key
    return keys


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of every slot, packed into 64-bit words: (sets, slots / 32)."""
    two = (signature & np.uint64(3)).reshape(len(signature), -1, 32)
    return (two << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
