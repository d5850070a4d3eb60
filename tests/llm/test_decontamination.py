"""Benchmark hits against a word-by-word search."""

import random
import re

from cropsignal.llm import decontamination
from cropsignal.llm.decontamination import contamination


def searched(text, items):
    """Hit words and hit items of one text, by comparing every passage at every place."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                               re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, owners = cut(text), set(), set()
    for item, own in items:
        own = cut(own)
        span = min(13, len(own))
        for i in range(len(own) - span + 1 if own else 0):
            for at in range(len(words) - span + 1):
                if words[at:at + span] == own[i:i + span]:
                    hit.update(range(at, at + span))
                    owners.add(item)
    return len(words), len(hit), sorted(str(o) for o in owners if o is not None)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(4)
    vocabulary = ["Élan", "élan", "the", "The", "of", "x1", "straße", "Ünder", "a-b", "Ⅳ", "ⅳ", "go"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 14, 13, 12, 5, 4, 20])]
    items += [(7, items[0][1]), (8, None), (9, " .,! "), (None, text(15))]
    docs = [(0, None), (1, ""), (2, "..."), (3, text(3)), (4, text(600)), (5, items[3][1].upper())]
    for i in range(6, 60):
        own = (rng.choice(items)[1] or "").split()
        a = rng.randrange(len(own) + 1)
        docs.append((i, f"{text(rng.randrange(40))}, {' '.join(own[a:a + rng.randrange(25)])} {text(rng.randrange(30))}"))
    docs.append(docs[-1])
    got = contamination(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id int, text string, mark string, span int"),
                        spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {
        i: searched(t, items) for i, t in docs}
    assert len(got) == len(docs) - 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, 0, [])]
    assert contamination(docs.limit(0), docs.toDF("item_id", "text")).collect() == []


def test_the_map_of_fingerprints_grows_with_them(spark):
    marks = [(i * 7919) << 28 for i in range(1, 5000)]
    bits, words = decontamination._bit_map(spark.createDataFrame([(m,) for m in marks], "mark long"))
    assert 64 * words >= 16 * len(marks)
    held = [b & (1 << 64) - 1 for b in spark.range(1).select(bits.alias("bits")).first().bits]
    wanted = {(m >> 28) % (64 * words) for m in marks}
    assert {64 * k + j for k, b in enumerate(held) for j in range(64) if b >> j & 1} == wanted
