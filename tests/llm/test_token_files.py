"""Record files and edit-aware counts against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropsignal.llm import token_counts, token_files

TEXTS = ["the cat's  hat. don't stop", None, "", " ", "é à  b　 c\n\n d", "<|endoftext|> a<|endoftext|>b", "日本 語 \t x",
         "word, " * 3000, "a|b ||c 'll we'll 12a3 ___x", "x" * 2000, "\n\nline\n\nline\nline\n", "tail  \n "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_ids_in_order(spark, tmp_path, path):
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int").repartition(3)
    index = token_files.write_token_files(docs, path, str(tmp_path / "a"))
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(index).collect()}
    start, expected, ids_of = 0, {}, {}
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i * 3], ids_of[i * 3] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), ids
        start += len(ids)
    assert got == expected
    orders = [[r.doc_id for r in token_files.read_shuffled(index, seed).collect()] for seed in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2] and sorted(orders[2]) == sorted(expected)
    assert {r.doc_id: r.ids for r in token_files.read_shuffled(index, 3).collect()} == ids_of
    empty = token_files.write_token_files(docs.limit(0), path, str(tmp_path / "b"))
    assert token_files.read_token_files(empty).collect() == []


def test_damage_is_noticed():
    record = bytearray(token_files.framed(None, np.arange(5, dtype=np.uint16)))
    read = lambda data: token_files.unframed(__import__("io").BytesIO(data).read, "a file")
    assert read(bytes(record))[0] is None and read(b"") is None
    for i in range(len(record)):
        hurt = record.copy()
        hurt[i] ^= 1
        with pytest.raises(ValueError):
            read(bytes(hurt))


def test_counts_after_random_edits(spark, path):
    rng, plain = random.Random(5), Tokenizer.from_file(path)
    count = lambda t: len(plain.encode(t, add_special_tokens=False).ids)
    rows, after = [], {}
    for i in range(60):
        text = (rng.choice(TEXTS) or "") + " ".join(rng.choice(["río", "the", "don't", "\n", " ", "42"]) for _ in range(rng.randrange(900)))
        spots = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(4)))
        edits = [(a, b, rng.choice(["", " ", "s", "\nnew words é ", "x" * 900])) for a, b in zip(spots[::2], spots[1::2])]
        if any(a[1] == b[0] for a, b in zip(edits, edits[1:])):
            edits = edits[:1]
        rows.append((i, text, edits))
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        after[i] = text
    docs = spark.createDataFrame(rows, f"doc_id int, text string, edits {token_counts.EDITS}")
    got = token_counts.count_tokens(docs, path, edits="edits")
    assert {r.doc_id: (r.n_tokens, r.n_tokens_after) for r in got.collect()} == {
        i: (count(t), count(after[i])) for i, t, _ in rows}
    changed = spark.createDataFrame(list(after.items()), "doc_id int, text string").join(got.select("doc_id", "tree"), "doc_id")
    again = token_counts.count_tokens(changed.withColumn("edits", F.expr(f"cast(array(struct(0L, 1L, 'Q ')) as {token_counts.EDITS})")),
                                      path, edits="edits", tree="tree")
    assert {r.doc_id: (r.n_tokens, r.n_tokens_after) for r in again.collect()} == {
        i: (count(t), count("Q " + t[1:])) for i, t in after.items()}


def test_repeated_lines(spark, path):
    texts = [*TEXTS, "a\nb\na\na", "é\né\n\n\nq"]
    docs = token_counts.repeated_line_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    plain = Tokenizer.from_file(path)

    def cleaned(text):
        lines = (text or "").split("\n")
        return "\n".join(x for i, x in enumerate(lines) if not x or x not in lines[:i])

    got = {r.doc_id: r.n_tokens_after for r in token_counts.count_tokens(docs, path, edits="edits").collect()}
    assert got == {i: len(plain.encode(cleaned(t), add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_many_repeated_lines_cost_one_pass(spark, path):
    lines = [f"line {i % 700} of a long text" if i % 3 else f"once {i}" for i in range(30_000)]
    text = "\n".join(lines)
    docs = token_counts.repeated_line_edits(spark.createDataFrame([(1, text)], "doc_id int, text string"))
    got = token_counts.count_tokens(docs, path, edits="edits").first()
    count = lambda t: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    kept = "\n".join(dict.fromkeys(lines))
    assert (got.n_tokens, got.n_tokens_after) == (count(text), count(kept))
    assert got.n_edits == len(lines) - len(set(lines)) and got.encoded_bytes <= len(text)
    assert sum(got.tree.bytes) == len(kept) and max(got.tree.bytes) < 1000
