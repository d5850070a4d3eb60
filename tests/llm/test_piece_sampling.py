"""Sampled segmentations: lossless, repeatable and drawn with the right frequencies."""

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cropsignal.llm import piece_sampling as ps
from cropsignal.llm import wordhash

TEXTS = [None, "", " ", "a", "hello", "The  lazy\tdog\r\n\n jumps. ", "▁ mark ▁▁", "日本語 🙂 ñandú \x00\x01",
         "<s> </s> <0x41>", "x" * 3000, "word " * 4000, "çá va"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip(spark, model_path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, key int")
    got = ps.sample_pieces(docs, model_path)
    rows = {r.doc_id: r for r in got.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert all(r.lossless and r.n_pieces == len(r.piece_ids) for r in rows.values())
    assert {i: library.decode(r.piece_ids) for i, r in rows.items()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in ps.decode_pieces(got, model_path).collect()} == {
        i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.piece_ids for r in ps.sample_pieces(docs.repartition(3), model_path).collect()} == {
        i: r.piece_ids for i, r in rows.items()}
    assert ps.sample_pieces(docs.limit(0), model_path).collect() == []


def test_frequencies_follow_the_weights(model_path):
    with open(model_path, "rb") as file:
        pieces = ps.Pieces(file.read())
    word, rows = b"there", 40_000
    paths = {}

    def spell(at, ids, weight):
        if at == len(word) + 1:
            paths[ids] = math.exp(weight)
        for i, text in enumerate(pieces.text):
            if text and pieces.weight[i] > ps._BYTE_WEIGHT and (b" " + word).startswith(text, at):
                spell(at + len(text), (*ids, i), weight + pieces.weight[i])

    spell(0, (), 0.0)
    ids, count = ps.encode(pieces, np.frombuffer(word * rows, np.uint8), np.arange(rows + 1) * len(word),
                           np.arange(rows, dtype=np.uint64) * np.uint64(977))
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(count)[:-1]))
    assert set(drawn) <= set(paths)
    for path, weight in paths.items():
        share = weight / sum(paths.values())
        assert abs(drawn[path] / rows - share) < 5 * math.sqrt(share / rows) + 1e-4


def test_a_block_takes_little_memory(model_path):
    with open(model_path, "rb") as file:
        pieces = ps.Pieces(file.read())
    # Random letters, made up for the test, so that hardly any word repeats.
    letters = np.random.default_rng(3).choice(np.frombuffer(b"etaoinshrdlu      ", np.uint8), (3000, 2000))
    batch = pa.record_batch({"text": [row.tobytes().decode() for row in letters]})
    block = next(wordhash.blocks(iter([batch]), "text", ps._BLOCK))
    data, at = wordhash.utf8(block.column("text"))
    tracemalloc.start()
    ps.encode(pieces, data, at, np.zeros(len(block), np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
