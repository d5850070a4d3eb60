"""Byte-pair encoding by longest matches, with steps back where a match cannot stand.

Merging bytes in order of rank gives the one token sequence in which every two
neighbours, merged anew by themselves, come out as they are. So it can be found
without merging a text: from the start on, take the longest token that stands
after the one before; where none does, give up the last token for its next
shorter one. A place that proved a dead end is not tried again, and the answer
for two neighbours is remembered, so the work grows with the length of the text.

Tokens are found by an Aho-Corasick automaton over text in which each character
stands for one byte (Latin-1).
"""

from __future__ import annotations

import base64
import hashlib
from collections import namedtuple
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash
from cropsignal.llm.chunk_encoding import ChunkEncoder

#: The split pattern of the vocabulary: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of neighbours that a worker remembers at most before it starts anew.
REMEMBERED = 2_000_000

_NONE = float("inf")
Encoded = namedtuple("Encoded", "ids")


class BytePairs:
    """The encoder of one vocabulary, given as text lines of a token in base64 and its rank.

    Every byte must be a token. Pieces are strings whose characters stand for bytes.
    """

    def __init__(self, ranks: str, pattern: str = PATTERN):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.rank = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.pieces = regex.compile(pattern)
        self.found = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.found.add_word(token, (len(token) - 1, rank))
        self.found.make_automaton()
        self.shorter = {rank: next((self.rank[token[:k]] for k in range(len(token) - 1, 0, -1)
                                    if token[:k] in self.rank), None)
                        for token, rank in self.rank.items()}
        self.split: dict[int, tuple[int, int] | None] = {}
        self.standing: dict[tuple[int, int], bool] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging its bytes never gives it."""
        if token not in self.split:
            parts, last = list(self.token[token]), None
            while len(parts) > 1:
                ranks = [self.rank.get(a + b, _NONE) for a, b in zip(parts, parts[1:])]
                least = min(ranks)
                if least == _NONE:
                    last = None
                    break
                at = ranks.index(least)
                last = self.rank[parts[at]], self.rank[parts[at + 1]]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.split[token] = last
        return self.split[token]

    def stands(self, last: int, token: int) -> bool:
        """True if merging the bytes of two neighbours leaves them as they are.

        Goes back through the merges that made them, latest first, and looks
        whether the parts that met at the border would have merged before. Of
        merges of equal rank the leftmost comes first.
        """
        text, left, right, before = self.token, last, token, _NONE
        while True:
            if self.rank.get(text[left] + text[right], _NONE) < before:
                return False
            open_left, open_right = len(text[left]) > 1, len(text[right]) > 1
            if not open_left and not open_right:
                return True
            back_left = open_left and (left > right or not open_right)
            parts = self.halves(left if back_left else right)
            if parts is None:
                return False
            if back_left:
                before, left = left, parts[1]
            else:
                before, right = right + 1, parts[0]

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece."""
        if piece in self.rank:
            return [self.rank[piece]]
        longest = [0] * len(piece)
        for end, (size, token) in self.found.iter(piece):
            longest[end - size] = token  # matches come in order of their end, the longest last
        ids: list[int] = []
        dead: set[int] = set()
        at, token, standing = 0, longest[0], self.standing
        while at < len(piece):
            end = at + len(self.token[token])
            fits = end not in dead
            if fits and not ids:
                fits = self.token[token] == piece[0] or self.halves(token) is not None
            elif fits:
                pair = ids[-1], token
                fits = standing.get(pair)
                if fits is None:
                    if len(standing) >= REMEMBERED:
                        standing.clear()
                    fits = standing[pair] = self.stands(*pair)
            if fits:
                ids.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
                continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                last = ids.pop()
                at -= len(self.token[last])
                token = self.shorter[last]
        return ids

    def encode(self, text: str) -> list[int]:
        """The tokens of a text."""
        return [i for piece in self.pieces.findall(text)
                for i in self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))]

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[Encoded]:
        """Encode many texts, as the tokenizers library does; there are no special tokens."""
        return [Encoded(self.encode(text)) for text in texts]


class PairChunks(ChunkEncoder):
    """Encodes columns of text by a vocabulary of ranks, each distinct chunk once."""

    def __init__(self, ranks: str):
        self.tokenizer = BytePairs(ranks)
        self._forget()


def _read(path: str) -> str:
    with open(path, encoding="ascii") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: its whole text's tokens as unsigned 32-bit little-endian integers.

    Strings of special tokens are ordinary text. A null text counts as empty,
    which has no tokens. Repeated rows stay, and other columns are ignored,
    whatever their names.
    """
    ranks = _read(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairChunks.of(ranks)
        for batch in wordhash.blocks(batches, "text"):
            ids, at = encoder.encode(*wordhash.utf8(batch.column("text")))
            ids = ids.astype("<u4")
            rows = [ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id bigint, ids binary"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) plus ``decoded``: the bytes that the tokens stand for.

    Null ids count as none. An id outside the vocabulary fails the job.
    """
    ranks = _read(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: token.encode("latin-1") for i, token in PairChunks.of(ranks).tokenizer.token.items()}
        for batch in wordhash.blocks(batches, "ids"):
            decoded = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                       for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")
