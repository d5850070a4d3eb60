"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked, and such places cut a text into groups. Of two linked
tokens one ends with the other, so there can be only so many pairs as the
vocabularies have token endings, whatever the size of the corpus. These pairs
are numbered by a minimal perfect hash. A first pass counts links in one dense
vector per task, which are summed up a tree; a second pass aligns the texts
anew and looks the counts of their links up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cropsignal.llm import wordhash
from cropsignal.llm.byte_pairs import Encoded
from cropsignal.llm.chunk_encoding import ChunkEncoder
from cropsignal.llm.minimal_hash import MinimalHash

#: Steps of the tree in which count vectors are summed: at n tasks, the driver gets about the
#: fourth root of n vectors.
DEPTH = 4
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_ROW = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups string")


def _level_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones as they are, others from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(seen))
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevel(ChunkEncoder):
    """A byte-level tokenizer, given as JSON; strings of special tokens are ordinary text."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.tokenizer.encode_special_tokens = True
        written = _level_bytes()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = (bytes(map(written.__getitem__, token)) if written.keys() >= set(token)
                              else token.encode())


class Pieces(ChunkEncoder):
    """A SentencePiece tokenizer, given as its model in Latin-1; texts bring their leading space along."""

    def __init__(self, model: str):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.encode("latin-1"))
        proto.normalizer_spec.add_dummy_prefix = False
        self.tokenizer = self
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.tokens = []
        for piece in proto.pieces:
            byte = _BYTE.fullmatch(piece.piece) if piece.type == piece.BYTE else None
            self.tokens.append(bytes([int(byte[1], 16)]) if byte else piece.piece.replace("▁", " ").encode())
        self.joined = np.zeros(1 << 16, bool)
        for token in self.tokens:
            self.joined[[a << 8 | b for a, b in zip(token, token[1:])]] = True
        self._forget()

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[Encoded]:
        return [Encoded(ids) for ids in self.library.encode(texts, num_threads=1)]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As for other chunks, but cut between characters that no piece joins."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1].astype(np.int64) << 8 | data[1:]] & (data[1:] & 0xC0 != 0x80)
        cut[at[:-1][np.diff(at) > 0]] = True
        start = np.flatnonzero(cut)
        begin, size = self.lookup(data, start)
        upto = np.append(0, np.cumsum(size))
        return (self.ids[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], size)],
                upto[np.searchsorted(start, at)])


class _Table:
    """The bytes of a vocabulary's tokens, for whole arrays of ids."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, of_row: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For every row, whether its ids spell its bytes."""
        size, rows = self.size[ids], len(at) - 1
        same = np.bincount(of_row, size, rows).astype(np.int64) == np.diff(at)
        kept = same[of_row]
        ids, size = ids[kept], size[kept]
        spelt = self.data[np.arange(int(size.sum())) + np.repeat(self.begin[ids] - np.cumsum(size) + size, size)]
        byte_row = np.repeat(np.arange(rows), np.diff(at))
        byte_row, wanted = byte_row[same[byte_row]], data[same[byte_row]]
        same[byte_row[spelt != wanted]] = False
        return same


def linkable(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids (a << 32 | b) of which one token ends with the other."""
    keys = []
    for ours, theirs, ours_left in ((a, b, True), (b, a, False)):
        known: dict[bytes, list[int]] = {}
        for i, token in enumerate(theirs):
            known.setdefault(token, []).append(i)
        for i, token in enumerate(ours):
            for k in range(len(token)):
                for j in known.get(token[k:], ()):
                    keys.append(i << 32 | j if ours_left else j << 32 | i)
    return np.unique(np.array(keys, np.uint64))


class Alignment:
    """Aligned tokens of a block of texts."""

    def __init__(self, first: ByteLevel, second: Pieces, tables: tuple[_Table, _Table], column: pa.Array):
        data, at = wordhash.utf8(column)
        size = np.diff(at)
        filled = size > 0
        spaced = np.append(0, np.cumsum(size + filled))
        text = np.full(spaced[-1], 0x20, np.uint8)
        inside = np.ones(len(text), bool)
        inside[spaced[:-1][filled]] = False
        text[inside] = data
        self.rows = len(size)
        good, found = filled.copy(), []
        for encoder, table in zip((first, second), tables):
            ids, upto = encoder.encode(text, spaced)
            of_row = np.repeat(np.arange(self.rows), np.diff(upto))
            good &= table.spells(ids, of_row, text, spaced)
            found.append((ids.astype(np.int64), of_row))
        #: For each tokenizer: ids, rows, and whether a token of the other ends there too.
        self.ids, self.row, self.shared, end = [], [], [], []
        for (ids, of_row), table in zip(found, tables):
            kept = good[of_row]
            self.ids.append(ids[kept])
            self.row.append(of_row[kept])
            end.append(np.cumsum(table.size[ids[kept]]))
        for own, other in (end, end[::-1]):
            marked = np.zeros(int(own[-1]) + 1 if len(own) else 1, bool)
            marked[other] = True
            self.shared.append(marked[own])
        a, b = (ids[shared] for ids, shared in zip(self.ids, self.shared))
        self.linked_b, self.link_row = b, self.row[0][self.shared[0]]
        self.keys = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)

    def groups(self) -> list[str]:
        """Each row's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        place, codes = [], []
        ends = [np.flatnonzero(shared) + 1 for shared in self.shared]
        for side in (0, 1):
            group = np.cumsum(self.shared[side]) - self.shared[side]
            before = np.append(0, ends[1 - side])
            place.append(np.arange(len(group)) + before[group + side])
            codes.append(self.ids[side] * 4 + np.where(self.shared[side], side + 1, 0))
        order = np.empty(len(place[0]) + len(place[1]), np.int64)
        order[place[0]], order[place[1]] = codes
        upto = np.append(0, np.cumsum(sum(np.bincount(r, minlength=self.rows) for r in self.row)))
        distinct, which = np.unique(order, return_inverse=True)
        written = np.array([f"{c >> 2}{',|;'[c & 3]}" for c in distinct.tolist()] + [""], object)[:-1]
        words = written[which].tolist()
        return ["".join(words[a:b])[:-1] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row.

    A is the byte-level tokenizer, which gets a space before the text, B the
    SentencePiece one, which adds it. ``groups`` lists the ids of each group.
    A group ends with one link. A link's count is how often the corpus links
    its two ids; ``n_best`` links have the highest count of their B id, and
    ``count_sum`` adds all up. A null or empty text, or one that either
    tokenizer does not spell back, has no tokens: zeros and an empty text.
    Repeated rows count each. Other columns are ignored, whatever their names.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_path, "rb") as file:
        model = file.read().decode("latin-1")
    vocabularies = ByteLevel.of(byte_level).tokens, Pieces.of(model).tokens
    pairs = MinimalHash(linkable(*vocabularies))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        first, second = ByteLevel.of(byte_level), Pieces.of(model)
        tables = _Table(first.tokens), _Table(second.tokens)
        for batch in wordhash.blocks(batches, "text"):
            yield batch, Alignment(first, second, tables, batch.column("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for _, found in aligned(batches):
            total += np.bincount(pairs.numbers(found.keys), minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    vectors = texts.mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    counts = vectors.treeReduce(np.add, DEPTH) if vectors.getNumPartitions() else np.zeros(len(pairs), np.int64)
    best = np.zeros(len(vocabularies[1]), np.int64)
    np.maximum.at(best, (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in aligned(batches):
            count = counts[pairs.numbers(found.keys)]
            links = np.bincount(found.link_row, minlength=found.rows)
            total = np.zeros(found.rows, np.int64)
            np.add.at(total, found.link_row, count)
            top = np.bincount(found.link_row[count == best[found.linked_b]], minlength=found.rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(np.bincount(r, minlength=found.rows)) for r in found.row],
                 *map(pa.array, (links, links, top, total)), pa.array(found.groups(), pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return texts.mapInArrow(look_up, _ROW)
