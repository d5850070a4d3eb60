"""Sampled SentencePiece segmentations that can be repeated and undone.

All ways to spell a text in pieces form a lattice. Forward filtering sums the
weights of the paths that lead to each position; backward sampling then walks
from the end to the start and draws each last piece in proportion to the
paths that it closes. Draws depend only on a seed, the row's key and the
position in its text, so the same row is always segmented alike.

No piece holds certain pairs of neighbouring bytes. Between those the lattice
is a single point, and the text falls apart into chunks whose segmentations
are independent. Filtering is therefore done once per distinct chunk of a
block, sampling for every chunk.

Merge ranks take the place of piece frequencies (a piece weighs one over its
rank), since the vocabulary may come without probabilities. Characters
outside the vocabulary are spelt in byte pieces, as is a literal U+2581, so
decoding gives back every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash

#: Exponent of the piece weights: lower spreads the samples, higher favours the likeliest segmentation.
SHARPNESS = 1.0
#: Texts are segmented in blocks of about this many bytes; their lattice takes about a hundred times as much.
_BLOCK = 512 << 10
_SPACE_MARK = "▁"
_BYTE_WEIGHT = -25.0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A vocabulary as lookup tables."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain, self.text, self.byte_piece = [], [b""] * source.get_piece_size(), np.full(256, -1)
        for i in range(source.get_piece_size()):
            if source.is_byte(i):
                value = int(source.id_to_piece(i)[3:5], 16)
                self.byte_piece[value], self.text[i] = i, bytes([value])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.text[i] = source.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
                plain.append(i)
        if (self.byte_piece < 0).any():
            raise ValueError("the vocabulary needs a piece for every byte")
        self.weight = np.full(len(self.text), _BYTE_WEIGHT)
        self.weight[plain] = -sharpness * np.log(np.arange(len(plain)) + 10.0)
        self.joined = np.zeros(1 << 16, bool)
        levels: list[dict[int, int]] = []
        mask, base = (1 << 64) - 1, int(_BASE)
        for i in plain:
            piece, code = self.text[i], 0
            for depth, byte in enumerate(piece):
                code = (code * base + byte + 1) & mask
                if depth == len(levels):
                    levels.append({})
                levels[depth].setdefault(code, -1)
                if depth:
                    self.joined[piece[depth - 1] << 8 | byte] = True
            levels[len(piece) - 1][code] = i
        self.levels = []
        for level in levels:
            codes = np.array(sorted(level), np.uint64)
            self.levels.append((codes, np.array([level[c] for c in codes.tolist()], np.int64)))
        self.size = np.array([len(t) for t in self.text])
        self.begin = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(self.text), np.uint8)

    def edges(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every match in ``data``; no match passes ``end`` of its position."""
        starts, pieces = [], []
        at, code = np.arange(len(data)), np.zeros(len(data), np.uint64)
        for depth, (codes, piece) in enumerate(self.levels):
            inside = at + depth < end[at]
            at, code = at[inside], code[inside]
            if not len(at):
                break
            code = code * _BASE + data[at + depth] + np.uint64(1)
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            known = codes[place] == code
            at, code, found = at[known], code[known], piece[place[known]]
            starts.append(at[found >= 0])
            pieces.append(found[found >= 0])
        return np.concatenate(starts), np.concatenate(pieces)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a sequence of pieces spells, with the space that encoding puts in front."""
        size = self.size[ids]
        first = np.cumsum(size) - size
        return self.bytes[np.arange(int(size.sum())) + np.repeat(self.begin[ids] - first, size)]


def _filter(pieces: Pieces, data: np.ndarray, start: np.ndarray, size: np.ndarray):
    """Forward filtering of chunks that lie one after another in ``data``.

    Returns the first edge into each position and, for the edges sorted by
    their end, the running share of the paths to that end, the edge's start and
    its piece.
    """
    end = np.repeat(start + size, size)
    source, piece = pieces.edges(data, end)
    # Characters that no piece spells alone get byte pieces.
    lead = (data & 0xC0) != 0x80
    width = np.diff(np.append(np.flatnonzero(lead), len(data)))
    spelt = np.zeros(len(data), bool)
    char_size = np.zeros(len(data), np.int64)
    char_size[lead] = width
    spelt[source[pieces.size[piece] == char_size[source]]] = True
    bare = np.flatnonzero(~np.repeat(spelt[lead], width)) if lead.any() else np.arange(len(data))
    source = np.concatenate([source, bare])
    piece = np.concatenate([piece, pieces.byte_piece[data[bare]]])
    target = source + pieces.size[piece]
    order = np.argsort(target, kind="stable")
    source, piece, target = source[order], piece[order], target[order]
    # Positions are taken by their distance from the chunk's start, all chunks at once.
    chunk = np.repeat(np.arange(len(start)), size)[source]
    depth = target - start[chunk]
    deepest = int(size.max(initial=0))
    by_depth = np.argsort(depth.astype(np.uint16) if deepest < 1 << 16 else depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(1, deepest + 2))
    total = np.zeros(len(data) + 1)  # log weight of all paths to a position; a chunk's end is kept apart
    at_start = np.zeros(len(data) + 1, bool)
    at_start[start] = True
    share = np.empty(len(source))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        edge = by_depth[a:b]
        if not len(edge):
            continue
        weight = pieces.weight[piece[edge]] + np.where(at_start[source[edge]], 0, total[source[edge]])
        new = np.flatnonzero(np.append(True, np.diff(target[edge]) != 0))
        count = np.diff(np.append(new, len(edge)))
        top = np.maximum.reduceat(weight, new)
        part = np.exp(weight - np.repeat(top, count))
        whole = np.add.reduceat(part, new)
        total[target[edge[new]]] = top + np.log(whole)
        upto = np.cumsum(part)
        upto -= np.repeat(upto[new] - part[new], count)
        share[edge] = upto / np.repeat(whole, count)
        share[edge[new + count - 1]] = 1
    return np.searchsorted(target, np.arange(len(data) + 1)), share, source, piece


def encode(pieces: Pieces, data: np.ndarray, at: np.ndarray,
           seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of texts given as bytes and row offsets, and the number of ids of each row."""
    size = np.diff(at)
    row_start = at[:-1] + np.cumsum(size > 0) - (size > 0)
    text = np.full(len(data) + int((size > 0).sum()), 0x20, np.uint8)
    kept = np.ones(len(text), bool)
    kept[row_start[size > 0]] = False
    text[kept] = data
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(len(size), np.int64)
    cut = np.ones(len(text), bool)
    cut[1:] = ~pieces.joined[text[:-1].astype(np.int64) << 8 | text[1:]]
    cut[row_start[size > 0]] = True
    begin = np.flatnonzero(cut)
    length = np.diff(np.append(begin, len(text)))
    _, sample, which = np.unique(wordhash.word_hashes(text, begin, begin + length, fold=False),
                                 return_index=True, return_inverse=True)
    own_size = length[sample]
    own_start = np.cumsum(own_size) - own_size
    inside = np.arange(int(own_size.sum())) + np.repeat(begin[sample] - own_start, own_size)
    into, share, source, piece = _filter(pieces, text[inside], own_start, own_size)

    row = np.repeat(np.arange(len(size)), size + (size > 0))
    chosen = np.full(len(text), -1, np.int32)
    low = own_start[which]
    place = low + length
    shift = begin - low
    while len(place):
        here = place + shift - 1
        owner = row[here]
        draw = wordhash.mix(seeds[owner] + (here - row_start[owner]).astype(np.uint64) * _BASE)
        draw = (draw >> np.uint64(11)) * 2.0 ** -53
        edge = into[place]
        later = np.flatnonzero(draw >= share[edge])
        while len(later):
            edge[later] += 1
            later = later[draw[later] >= share[edge[later]]]
        place = source[edge]
        chosen[place + shift] = piece[edge]
        going = place > low
        place, low, shift = place[going], low[going], shift[going]
    used = chosen >= 0
    return chosen[used].astype(np.int64), np.bincount(row[used], minlength=len(size))


def sample_pieces(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text",
                  seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, lossless): a sampled segmentation of every row's whole text.

    ``lossless`` tells whether decoding the pieces gave back the very text. A
    null or empty text has no pieces. Rows with equal ids and texts get equal
    segmentations; a null id counts as a key of its own. Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, sharpness)
        for batch in wordhash.blocks(batches, "text", _BLOCK):
            data, at = wordhash.utf8(batch.column("text"))
            ids, count = encode(pieces, data, at, batch.column("key").to_numpy().view(np.uint64))
            ends = np.append(0, np.cumsum(count))
            spelt, size = pieces.decode(ids), np.diff(at)
            back = np.append(0, np.cumsum(pieces.size[ids]))[ends]
            same = np.diff(back) == size + (size > 0)
            front = np.zeros(len(spelt), bool)
            front[back[:-1][size > 0]] = True
            if same.all():
                wrong = np.flatnonzero(spelt[~front] != data)
                same[np.searchsorted(at, wrong, "right") - 1] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids, pa.int32())),
                 pa.array(count, pa.int64()), pa.array(same)],
                ["doc_id", "piece_ids", "n_pieces", "lossless"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.lit(seed), F.col(doc_id)).alias("key"),
                        F.col(text).alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, "
                             "piece_ids array<int>, n_pieces bigint, lossless boolean"))


def decode_pieces(encoded: DataFrame, model_path: str, doc_id: str = "doc_id",
                  piece_ids: str = "piece_ids") -> DataFrame:
    """(doc_id, text): the texts that lists of pieces spell; a null list gives a null text."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(np.array(ids, np.int64)).tobytes()[1:].decode()
                     for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return (encoded.select(F.col(doc_id).alias("doc_id"), F.col(piece_ids).alias("piece_ids"))
            .mapInArrow(run, f"doc_id {encoded.schema[doc_id].dataType.simpleString()}, text string"))
