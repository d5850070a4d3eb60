"""Token counts that follow edits.

A document keeps a tree of counts: its leaves are stretches of a few hundred
bytes that begin where the tokenizer always splits, with their sizes and token
counts, and every node above holds the sums of the two below. An edit finds
its leaves by their sizes, encodes only these again, with a neighbour where
the edit touches a border, and updates the sums above them. Edits that share
leaves are encoded together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash
from cropsignal.llm.chunk_encoding import ChunkEncoder, cuts

LEAF_BYTES = 400

TREE = "struct<bytes:array<bigint>,tokens:array<bigint>>"
EDITS = "array<struct<start:bigint,end:bigint,text:string>>"


class CountTree:
    """Sums over leaves, as in a heap: node 1 is the root, and node n has the children 2n and 2n + 1."""

    def __init__(self, sizes: np.ndarray, tokens: np.ndarray):
        self.width = 1 << max(0, int(len(sizes) - 1).bit_length())
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(sizes)] = np.stack([sizes, tokens], axis=1)
        level = self.width
        while level > 1:
            level //= 2
            self.sums[level:2 * level] = self.sums[2 * level:4 * level:2] + self.sums[2 * level + 1:4 * level:2]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds byte ``at``, and where that leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at >= begin + self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.width, begin

    def replace(self, first: int, last: int, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Put new leaves in the places from ``first`` to ``last`` and update all above.

        Leaves beyond these places join the last one.
        """
        nodes = np.arange(first, last + 1) + self.width
        self.sums[nodes] = 0
        np.add.at(self.sums, nodes[np.minimum(np.arange(len(sizes)), len(nodes) - 1)], np.stack([sizes, tokens], axis=1))
        while nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]

    def leaves(self) -> np.ndarray:
        own = self.sums[self.width:]
        return own[own[:, 0] > 0]


def _leaves(encoder: ChunkEncoder, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes and token counts of the leaves of all rows of a block, and where each row's begin."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    start = cuts(data, at)
    _, count = encoder.lookup(data, start)
    row = np.searchsorted(at, start, "right")
    leaf = (start - at[row - 1]) // LEAF_BYTES
    new = np.flatnonzero(np.append(True, (np.diff(leaf) != 0) | (np.diff(row) != 0)))
    return np.diff(np.append(start[new], len(data))), np.add.reduceat(count, new), np.searchsorted(start[new], at)


def _trees(encoder: ChunkEncoder, data: np.ndarray, at: np.ndarray) -> list[CountTree]:
    """The trees of all rows of a block."""
    size, tokens, first = _leaves(encoder, data, at)
    return [CountTree(size[a:b], tokens[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _edit(tree: CountTree, raw: bytes, edits: list[tuple[int, int, bytes]], encoder: ChunkEncoder) -> int:
    """Apply edits (byte ranges of ``raw``, in order) to its tree; returns the bytes encoded.

    Edits whose leaves meet form one region, which is encoded once, so the
    work never exceeds one pass over the text.
    """
    regions: list[dict] = []
    for start, end, text in edits:
        first, begin = tree.leaf(max(0, start - 1))
        last, last_begin = tree.leaf(min(end, max(0, len(raw) - 1)))
        stop = last_begin + int(tree.sums[tree.width + last, 0])
        if not regions or first > regions[-1]["last"]:
            regions.append({"first": first, "last": last, "stop": stop, "at": begin, "parts": []})
        region = regions[-1]
        region["parts"] += [raw[region["at"]:start], text]
        region["at"] = max(region["at"], end)
        region["last"], region["stop"] = max(region["last"], last), max(region["stop"], stop)
    encoded = 0
    for region in regions:
        part = b"".join([*region["parts"], raw[region["at"]:region["stop"]]])
        sizes, tokens, _ = _leaves(encoder, np.frombuffer(part, np.uint8), np.array([0, len(part)]))
        tree.replace(region["first"], region["last"], sizes, tokens)
        encoded += len(part)
    return encoded


def count_tokens(docs: DataFrame, tokenizer_path: str, edits: str | None = None, tree: str | None = None,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_tokens_after, n_edits, encoded_bytes, tree) of every row.

    ``edits`` names a column of type ``EDITS``: replace the characters from
    ``start`` to ``end`` (exclusive, counted in the text before any edit) by
    ``text``. Edits may not overlap. ``tree`` names a column that an earlier
    call returned for the same text; without one the whole text is encoded.
    The result's tree describes the text after the edits. Null texts are
    empty, a null replacement deletes, and edits past the end stop there.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(tokenizer)
        for batch in wordhash.blocks(batches, "text"):
            data, at = wordhash.utf8(batch.column("text"))
            known, changes = (batch.column(c).to_pylist() for c in ("tree", "edits"))
            if None in known:
                trees = _trees(encoder, data, at)
            rows = []
            for i, change in enumerate(changes):
                own = trees[i] if known[i] is None else CountTree(
                    np.array(known[i]["bytes"], np.int64), np.array(known[i]["tokens"], np.int64))
                before, encoded = own.tokens, 0
                if change:
                    raw = data[at[i]:at[i + 1]].tobytes()
                    place = np.append(np.flatnonzero(data[at[i]:at[i + 1]] & 0xC0 != 0x80), len(raw))
                    byte = lambda n: int(place[min(max(n, 0), len(place) - 1)])
                    ranges = sorted(((byte(e["start"]), byte(e["end"]), (e["text"] or "").encode())
                                     for e in change), key=lambda e: e[:2])
                    encoded = _edit(own, raw, ranges, encoder)
                leaves = own.leaves()
                rows.append((before, own.tokens, len(change or ()), encoded,
                             {"bytes": leaves[:, 0].tolist(), "tokens": leaves[:, 1].tolist()}))
            kinds = [*[pa.int64()] * 4, pa.struct([("bytes", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "n_tokens", "n_tokens_after", "n_edits", "encoded_bytes", "tree"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        (F.col(tree) if tree else F.lit(None)).cast(TREE).alias("tree"),
                        (F.col(edits) if edits else F.lit(None)).cast(EDITS).alias("edits"))
            .mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_tokens bigint, "
                             f"n_tokens_after bigint, n_edits bigint, encoded_bytes bigint, tree {TREE}"))


def _repeated_lines(text: str | None) -> list[dict] | None:
    """An edit for each line equal to an earlier one, that deletes it with the line break before it."""
    seen, at, edits = set(), 0, []
    for line in (text or "").split("\n"):
        if line and line in seen:
            edits.append({"start": at - 1, "end": at + len(line), "text": ""})
        seen.add(line)
        at += len(line) + 1
    return edits or None


def repeated_line_edits(docs: DataFrame, text: str = "text", name: str = "edits") -> DataFrame:
    """``docs`` plus edits that delete each line equal to an earlier line, with its line break.

    Empty lines stay. A text without repeated lines, null or not, has null edits.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([_repeated_lines(t) for t in texts.to_pylist()], kind)

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    lines = F.split(text, "\n")
    # Only texts with repeated lines travel to the Python workers.
    repeats = F.when(F.size(F.array_distinct(lines)) < F.size(lines), F.col(text))
    return docs.withColumn(name, F.arrow_udf(find, EDITS)(repeats))
