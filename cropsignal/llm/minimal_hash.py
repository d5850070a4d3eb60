"""A minimal perfect hash: n known keys onto the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np

from cropsignal.llm.wordhash import mix

_STEP = 0x9E3779B97F4A7C15


class MinimalHash:
    """Numbers distinct 64-bit keys without gaps, and tells keys from strangers.

    Keys are thrown into twice as many slots as there are keys. Those alone in
    their slot stay there, the others go on to a new, smaller level. A key's
    number is the rank of its slot among all taken ones. The keys are kept in
    order of their numbers, so a looked-up key is verified.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        placed, taken, left = [np.zeros(0, np.uint64)], 0, keys.astype(np.uint64)
        while len(left):
            size = max(2 * len(left), 64)
            slot = self._slot(left, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            stays = alone[slot]
            placed.append(left[stays][np.argsort(slot[stays])])
            rank = np.full(size, -1, np.int32)
            rank[alone] = taken + np.arange(len(placed[-1]))
            self.levels.append(rank)
            taken, left = taken + len(placed[-1]), left[~stays]
        self.keys = np.concatenate(placed)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * _STEP & 0xFFFFFFFFFFFFFFFF)
        return (mix(keys ^ salt) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for those that are not known."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        going = np.arange(len(keys))
        for level, rank in enumerate(self.levels):
            if not len(going):
                break
            number = rank[self._slot(keys[going], level, len(rank))]
            found[going[number >= 0]] = number[number >= 0]
            going = going[number < 0]
        known = np.flatnonzero(found >= 0)
        found[known[self.keys[found[known]] != keys[known]]] = -1
        return found
