"""Collocations against a count by plain loops, and the filters they are counted in."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cropsignal.llm import collocations as co
from cropsignal.llm import quotient_filter as qf


def by_loops(docs, least, longest=5, top=2000):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q in often for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and often[q] >= counts[q[i:j]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(rows)


def made_up_documents():
    draw = random.Random(4)
    words = ["new", "York", "the", "of", "état", "é", "x\x01", "漢字", "a.b", "in", "CITY", "|"]
    docs = [(draw.choice(["en", "fr", None, "und"]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b"])
        + ("out of the blue sky " if draw.random() < 0.1 else "") for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    return docs + docs[:20] + [("en", None), ("en", ""), (None, "."), ("de", "one word"), ("en", "long " * 20_000)]


def test_equals_a_count_by_loops(spark, monkeypatch):
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, ids int, n int").repartition(5)
    got = co.collocations(table, least=12).collect()
    assert sorted(map(tuple, got)) == by_loops(docs, 12)
    # Many ranges of keys, and a short list.
    monkeypatch.setattr(co, "RANGE_ENTRIES", 500)
    assert sorted(map(tuple, co.collocations(table, least=12, top=7).collect())) == by_loops(docs, 12, top=7)


def test_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert co.collocations(docs).collect() == []
    assert co.collocations(docs.limit(0)).collect() == []
    assert co.collocations(docs, least=1, longest=2).count() == 2


def test_filters_give_back_what_went_in():
    draw = np.random.default_rng(3)
    for length, bits in ((1, 1), (2, 14), (3, 22), (5, 14), (5, 31), (4, 32)):
        packing = qf.Packing(length, bits)
        ids = draw.integers(0, 1 << bits, (3_000, length))
        ids[:1_000] = ids[0]
        keys, counts, which = qf.counted(packing.pack(list(ids.T)), np.ones(len(ids), np.int64))
        assert (packing.unpack(list(keys))[which] == ids).all()
        wanted = Counter(map(tuple, ids.tolist()))
        assert dict(zip(map(tuple, packing.unpack(list(keys)).tolist()), counts.tolist())) == wanted
        back, again = qf.read(packing, qf.write(packing, keys, counts, 0), 0)
        assert all((a == b).all() for a, b in zip(back, keys)) and (again == counts).all()
