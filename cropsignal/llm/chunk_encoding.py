"""Byte-level BPE of whole texts through their distinct chunks.

A byte-level BPE tokenizer first splits a text before encoding each part, and
it always splits where white space follows something else, or punctuation a
letter. Texts cut there have the same ids as their chunks in a row. Chunks repeat a lot, so each
distinct one goes through the tokenizer once and its ids are kept for later
blocks and tasks of the same worker.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from cropsignal.llm import wordhash

#: Distinct chunks that a worker remembers at most before it starts anew.
REMEMBERED = 2_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Without "|", since special tokens such as <|endoftext|> must stay whole.
_POINT = np.zeros(256, bool)
_POINT[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"]] = True


def cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Start of every chunk: rows begin one, and so do white space after a visible
    character and punctuation after a letter.

    Of non-ASCII characters only those of two bytes from U+00C0 on count as
    visible; some longer ones are white space.
    """
    cut = np.zeros(len(data), bool)
    cut[1:] = _WHITE[data[1:]] & _SOLID[data[:-1]] | _POINT[data[1:]] & _LETTER[data[:-1]]
    cut[2:] |= _WHITE[data[2:]] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3)
    cut[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes columns of text; one for each worker process, kind of encoder and tokenizer."""

    _made: dict[tuple[type, str], ChunkEncoder] = {}

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    @classmethod
    def of(cls, tokenizer: str) -> ChunkEncoder:
        """The worker's encoder for a tokenizer given as JSON."""
        if (cls, tokenizer) not in cls._made:
            cls._made[cls, tokenizer] = cls(tokenizer)
        return cls._made[cls, tokenizer]

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, codes: np.ndarray, chunks: list[str]) -> None:
        if len(self.codes) + len(codes) > REMEMBERED:
            self._forget()
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        size = np.array([len(x) for x in ids], np.int64)
        total = int(size.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * total, np.uint32)])
        self.ids[self.used:self.used + total] = [i for x in ids for i in x]
        place = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, place, codes)
        self.begin = np.insert(self.begin, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used += total

    def lookup(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every chunk begin in ``self.ids``, and how many there are."""
        end = np.append(start[1:], len(data))
        codes, sample, which = np.unique(wordhash.word_hashes(data, start, end, fold=False),
                                         return_index=True, return_inverse=True)
        if len(self.codes) + len(codes) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        if len(self.codes):
            new = self.codes[np.minimum(place, len(self.codes) - 1)] != codes
        if new.any():
            raw = data.tobytes()
            self._learn(codes[new], [raw[a:b].decode("utf-8", "replace") for a, b in
                                     zip(start[sample[new]].tolist(), end[sample[new]].tolist())])
            place = np.searchsorted(self.codes, codes)
        return self.begin[place][which], self.size[place][which]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after another, and where each row's begin (one more than rows)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        start = cuts(data, at)
        begin, size = self.lookup(data, start)
        upto = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], size)]
        return ids, upto[np.searchsorted(start, at)]
