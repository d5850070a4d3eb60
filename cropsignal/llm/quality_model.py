"""Text quality by attention over passages.

A document is a bag of passages of about a kilobyte, all of them encoded. The
label belongs to the document only, so the model learns which passages speak
for it: a gated attention weight for each passage, then a score of the
weighted mean passage (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash

PASSAGE_BYTES = 1000
#: Labelled documents that a model is fitted on at most, chosen by a hash of their ids.
TRAIN_ROWS = 6000
HIDDEN = 16
STEPS = 400
RATE = 0.02
#: Pull of all weights towards 0. Of the values with the fewest errors in three-fold validation, the strongest.
DECAY = 5e-3

#: Byte classes: one for each ASCII symbol, and one each for lower-case letters, capitals,
#: digits, other control characters, first bytes and later bytes of non-ASCII characters.
_CLASS = np.zeros(256, np.int64)
_CLASS[[*b" \t\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = np.arange(1, 36)
for _first, _last, _kind in ((97, 122, 36), (65, 90, 37), (48, 57, 38), (192, 255, 39), (128, 191, 40)):
    _CLASS[_first:_last + 1] = _kind
_CLASSES = 41
#: Pairs of neighbouring bytes, blind to the case of A-Z, fall into so many bins by their hashes. They tell
#: letters in their usual company from scrambled ones.
_BINS = 128
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_PAIR_BIN = (wordhash.mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64)) % np.uint64(_BINS)).astype(np.int64)
FEATURES = _CLASSES + _BINS + 2


def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a text column, and the number of passages of each row.

    The features are the square roots of the shares of each byte class and of
    each bin of byte pairs, the share of words that repeat the word before, and the mean word length. A
    null or empty text is one passage of zeros.
    """
    data, at = wordhash.utf8(column)
    size = np.diff(at)
    count = np.maximum(1, size // PASSAGE_BYTES)
    row = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = at[row] + nth * size[row] // count[row]
    length = np.diff(np.append(begin, at[-1]))
    passage = np.repeat(np.arange(len(row)), length)
    shares = np.bincount(passage * _CLASSES + _CLASS[data], minlength=len(row) * _CLASSES)
    features = np.zeros((len(row), FEATURES))
    features[:, :_CLASSES] = np.sqrt(shares.reshape(-1, _CLASSES) / np.maximum(length, 1)[:, None])
    if len(data):
        inside = np.append(False, passage[1:] == passage[:-1])
        pair = _FOLD[data]
        pair = _PAIR_BIN[np.append(0, pair[:-1]) << 8 | pair]
        shares = np.bincount((passage * _BINS + pair)[inside], minlength=len(row) * _BINS)
        features[:, _CLASSES:-2] = np.sqrt(shares.reshape(-1, _BINS) / np.maximum(length, 1)[:, None])
    start, end, first = wordhash.words(data, at)
    if len(start):
        code = wordhash.word_hashes(data, start, end)
        again = np.zeros(len(code), bool)
        again[1:] = code[1:] == code[:-1]
        again[first[:-1][first[:-1] < len(code)]] = False
        where = passage[start]
        words = np.maximum(np.bincount(where, minlength=len(row)), 1)
        features[:, -2] = np.bincount(where, again, len(row)) / words
        features[:, -1] = np.minimum(np.bincount(where, end - start, len(row)) / words, 50) / 10
    return features, count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Fitted weights; ``weights`` is None if the labels were all alike, and every score is ``share``."""

    share: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality of every text of a column."""
        if self.weights is None:
            return np.full(len(column), self.share)
        features, count = encode(column)
        return _forward(self.weights, (features - self.mean) / self.spread, count)["score"]

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """(doc_id, score), a row for every row of ``docs``; null and empty texts too."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in wordhash.blocks(batches, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(self.scores(batch.column("text")))], ["doc_id", "score"])

        return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                .mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double"))

    def keep(self, docs: DataFrame, least: float, text: str = "text") -> DataFrame:
        """The rows of ``docs``, unchanged, whose text scores ``least`` or more."""
        at = docs.columns.index(text)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                only = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
                good = [self.scores(part.column(0)) >= least for part in wordhash.blocks(iter([only]), "text")]
                yield batch.filter(pa.array(np.concatenate([*good, np.zeros(0, bool)])))

        return docs.mapInArrow(run, docs.schema)


def _forward(w: dict[str, np.ndarray], x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """All layers: passage vectors, gated attention, and the score of the weighted vector."""
    first = np.cumsum(count) - count
    hidden = np.tanh(x @ w["encode"] + w["encode_0"])
    content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
    weight = (content * gate) @ w["attend"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), count))
    weight /= np.repeat(np.add.reduceat(weight, first), count)
    pooled = np.add.reduceat(hidden * weight[:, None], first, axis=0)
    return {"hidden": hidden, "content": content, "gate": gate, "weight": weight, "pooled": pooled,
            "first": first, "score": _sigmoid(pooled @ w["score"] + w["score_0"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, count: np.ndarray,
               label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    f = _forward(w, x, count)
    error = (f["score"] - label) / len(label)
    pull = np.repeat(error, count)[:, None] * w["score"]
    gain = (pull * f["hidden"]).sum(axis=1)
    mean_gain = np.repeat(np.add.reduceat(f["weight"] * gain, f["first"]), count)
    attention = (f["weight"] * (gain - mean_gain))[:, None]
    content = attention * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
    gate = attention * w["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
    hidden = (f["weight"][:, None] * pull + content @ w["content"].T + gate @ w["gate"].T) * (1 - f["hidden"] ** 2)
    return {"encode": x.T @ hidden, "encode_0": hidden.sum(axis=0), "content": f["hidden"].T @ content,
            "gate": f["hidden"].T @ gate, "attend": (attention * f["content"] * f["gate"]).sum(axis=0),
            "score": error @ f["pooled"], "score_0": error.sum()}


def _fit(x: np.ndarray, count: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Weights after a fixed number of Adam steps from a fixed start."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_0": HIDDEN, "content": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": HIDDEN, "score": HIDDEN, "score_0": ()}
    w = {k: rng.normal(0, 0.2, shape) for k, shape in shapes.items()}
    slow, fast = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in _gradients(w, x, count, label).items():
            g = g + DECAY * w[k]
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.99 * fast[k] + 0.01 * g * g
            w[k] = w[k] - RATE * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(fast[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit a model on at most ``rows`` labelled documents, the same ones on every run.

    ``labels`` holds ids and 0/1 labels; null ids and labels are left out, and
    of several labels of an id the least counts. Only texts are learnt from.
    Without any labelled text all scores are 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.blocks(batches, "text"):
            features, count = encode(batch.column("text"))
            ends = np.append(0, np.cumsum(count * FEATURES)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.ListArray.from_arrays(ends, pa.array(features.reshape(-1), pa.float32()))],
                ["doc_id", "label", "features"])

    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).cast("bigint").alias("doc_id")).agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # At most ``rows`` small rows, so their broadcast is bounded.
    found = (texts.join(F.broadcast(chosen), "doc_id")
             .mapInArrow(run, "doc_id bigint, label int, features array<float>").toArrow()
             .combine_chunks().sort_by("doc_id"))
    label_values = found.column("label").to_numpy().astype(float)
    if len(set(label_values)) < 2:
        return QualityModel(float(label_values.mean()) if len(label_values) else 0.5)
    bags = found.column("features").combine_chunks()
    x = bags.flatten().to_numpy().astype(float).reshape(-1, FEATURES)
    count = np.diff(bags.offsets.to_numpy()) // FEATURES
    mean, spread = x.mean(axis=0), x.std(axis=0) + 0.02
    return QualityModel(float(label_values.mean()), mean, spread,
                        _fit((x - mean) / spread, count, label_values))
