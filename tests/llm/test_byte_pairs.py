"""Byte-pair encoding: the tokens of the reference library, and a lossless way back."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from cropsignal.llm import byte_pairs, queries

TEXTS = [None, "", " ", "a", "it's  we'll\t\n\n go.", "<|endoftext|> <|x", "日本語 🙂 ñandú \x00\x01", "   x　",
         "a" * 30_000, " " * 5_000, "word " * 4_000, "1234567 ½ ٣", "don't DON'T", "a", None]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, encoding="ascii") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_equal_the_library(ranks_path, library):
    with open(ranks_path, encoding="ascii") as file:
        own = byte_pairs.BytePairs(file.read())
    draw = random.Random(5)
    tokens = [t.decode("utf-8", "ignore") for t in library.token_byte_values()]
    kinds = [lambda: draw.choice("etaoin shr"), lambda: draw.choice(tokens), lambda: draw.choice("ab\n\t '.1é漢"),
             lambda: chr(draw.choice([draw.randint(0, 0x2FF), draw.randint(0, 0xD7FF), draw.randint(0x1F300, 0x1F9FF)]))]
    for _ in range(4_000):
        kind = draw.choice(kinds)
        text = "".join(kind() for _ in range(draw.randint(0, 30)))
        assert own.encode(text) == library.encode_ordinary(text), text


def test_merges_that_share_a_rank_go_from_the_left():
    letters = [bytes([i]) for i in range(256)]
    ranks = "\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(
        [*letters, b"aa", b"ba", b"aab", b"abc"]))
    own = byte_pairs.BytePairs(ranks)
    spelt = lambda text: [own.token[i] for i in own.encode(text)]
    assert spelt("aaa") == ["aa", "a"]
    assert spelt("aaba") == ["aa", "ba"]
    # No two tokens merge into "abc", so it stands only as a whole piece.
    assert spelt("abc") == ["abc"] and spelt("abcc") == ["a", "b", "c", "c"]


def test_round_trip_of_a_table(spark, ranks_path, library):
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, ids string").unionByName(
        spark.createDataFrame([(3, "a", "again")], "doc_id int, text string, ids string"))
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_path), ranks_path).collect()
    want = [(i if i else None, t or "") for i, t in enumerate(TEXTS)] + [(3, "a")]
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == sorted(
        (i or 0, library.encode_ordinary(t), t.encode()) for i, t in want)
    assert byte_pairs.encode_texts(docs.limit(0), ranks_path).collect() == []


def test_digests_of_every_document(spark, data_dir, library):
    base = str(data_dir / "odd")
    got = queries.byte_pair_tokens(spark, base).collect()
    want = []
    for row in spark.read.parquet(f"{base}/documents.parquet").collect():
        ids = library.encode_ordinary(row.text or "")
        want.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((row.text or "").encode()).hexdigest()))
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
