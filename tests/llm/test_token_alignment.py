"""Aligned tokens of two tokenizers, against an alignment by plain loops."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cropsignal.llm import queries, token_alignment
from cropsignal.llm.chunk_encoding import ChunkEncoder
from cropsignal.llm.minimal_hash import MinimalHash

TEXTS = [None, "", " ", "a", " a", "The  lazy\tdog\r\n\n jumps();\r\n over it's.", "an ▁ underline", "<|endoftext|> <s> <0x41>",
         "日本語 🙂 ñandú \x00\x01", "x" * 3_000, "lazy word " * 3_000, "a", "a", "The dog"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def by_loops(paths):
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True

    def align(texts):
        """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text."""
        found = []
        for text in texts:
            spaced = " " + (text or "")
            a = first.encode(spaced, add_special_tokens=False)
            b = second.encode(text or "")
            if not text or "▁" in text:  # the mark that stands for a space is not given back
                found.append(([], [], []))
                continue
            size = [len(first.id_to_token(i)) for i in a.ids]  # one character a byte
            parts = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
            end_a, end_b = np.cumsum(size).tolist(), np.cumsum(parts).tolist()
            assert end_a[-1] == end_b[-1] == len(spaced.encode())
            place_a, place_b = ({e: k for k, e in enumerate(ends)} for ends in (end_a, end_b))
            links, groups, i, j = [], [], 0, 0
            for e in sorted(place_a.keys() & place_b.keys()):
                k, m = place_a[e] + 1, place_b[e] + 1
                links.append((a.ids[k - 1], b[m - 1]))
                groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, b[j:m])))
                i, j = k, m
            found.append((a.ids, b, list(zip(links, groups))))
        count = Counter(link for _, _, links in found for link, _ in links)
        best = {}
        for (_, b), n in count.items():
            best[b] = max(n, best.get(b, 0))
        return [(len(a), len(b), len(g), len(g), sum(count[link] == best[link[1]] for link, _ in g),
                 sum(count[link] for link, _ in g), ";".join(text for _, text in g)) for a, b, g in found]
    return align


def test_alignment_of_odd_texts(spark, paths, by_loops):
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, groups string")
    got = token_alignment.align_tokens(docs.repartition(3), *paths).collect()
    want = [(i, *row) for i, row in enumerate(by_loops(TEXTS))]
    assert sorted((r.doc_id or 0, *r[1:]) for r in got) == want
    assert token_alignment.align_tokens(docs.limit(0), *paths).collect() == []


def test_encoders_of_one_tokenizer_stay_apart(paths):
    with open(paths[0], encoding="utf-8") as file:
        tokenizer = file.read()
    text = np.frombuffer(b"a<|endoftext|>b", np.uint8)
    for _ in range(2):  # the second time from memory, whichever was made first
        whole, _ = ChunkEncoder.of(tokenizer).encode(text, np.array([0, len(text)]))
        spelt, _ = token_alignment.ByteLevel.of(tokenizer).encode(text, np.array([0, len(text)]))
        assert len(whole) == 3 < len(spelt)


def test_alignment_of_every_document(spark, data_dir, by_loops):
    base = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    want = [(d.doc_id, *row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")
            for d, row in zip(docs, by_loops([d.text for d in docs]))]
    assert sorted(map(tuple, queries.token_correspondence(spark, base).collect())) == sorted(want)


def test_minimal_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 20_000).astype(np.uint64))
    numbers = MinimalHash(keys)
    assert sorted(numbers.numbers(keys).tolist()) == list(range(len(keys)))
    assert (numbers.keys[numbers.numbers(keys)] == keys).all()
    assert (numbers.numbers(keys + np.uint64(1 << 63)) == -1).all()
    assert len(MinimalHash(keys[:0]).numbers(keys)) == len(keys)
