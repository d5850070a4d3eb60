"""The quality model on made-up documents: held-out accuracy, gradients and odd rows."""

import random

import numpy as np

from cropsignal.llm import quality_model as qm


def made_up(n, rng):
    """Plain prose, some of it spoilt by a stretch of symbols, capitals or repetition."""
    rows = []
    for i in range(n):
        words = [rng.choice(["the", "river", "runs", "past", "old", "mills", "and", "fields"]) for _ in range(rng.randrange(30, 900))]
        good = rng.random() < 0.7
        if not good:
            a = rng.randrange(len(words))
            spoil = rng.choice([lambda w: w + "$$%", lambda w: w.upper() + "!!", lambda w: "same"])
            words[a:a + 60] = [spoil(w) for w in words[a:a + 60] or ["x"]] * 2
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(700, random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    model = qm.fit(docs, spark.createDataFrame([(i, q) for i, _, q in rows if i % 5], "doc_id long, quality int"))
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    held = [(got[i] >= 0.5) == q for i, _, q in rows if i % 5 == 0]
    assert len(got) == len(rows) and sum(held) / len(held) > 0.9
    assert {r.doc_id for r in model.keep(docs, 0.5).collect()} == {i for i, s in got.items() if s >= 0.5}


def test_scrambled_letters_are_told_from_prose(spark):
    rng = random.Random(7)
    words = ("the river runs past old mills and fields where people once worked through long winters until spring came "
             "back with floods that carried timber down towards harbour towns").split()
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(40, 600))]
        good = rng.random() < 0.6
        rows.append((i, " ".join(text if good else ["".join(rng.sample(w, len(w))) for w in text]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = qm.fit(docs, docs.where("doc_id % 3 > 0").select("doc_id", "quality"))
    held = docs.where("doc_id % 3 = 0").join(model.score(docs), "doc_id").collect()
    assert sum((r.score >= 0.5) == r.quality for r in held) / len(held) > 0.98


def test_gradients():
    rng = np.random.default_rng(2)
    x, count, label = rng.normal(size=(9, 3)), np.array([1, 5, 3]), np.array([1.0, 0.0, 1.0])
    qm_shapes = {"encode": (3, 4), "encode_0": 4, "content": (4, 4), "gate": (4, 4), "attend": 4, "score": 4, "score_0": ()}
    w = {k: rng.normal(size=s) for k, s in qm_shapes.items()}

    def loss(w):
        p = qm._forward(w, x, count)["score"]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, gradient in qm._gradients(w, x, count, label).items():
        for spot in np.ndindex(np.shape(w[name])):
            bump = np.zeros(np.shape(w[name]))
            bump[spot] = 1e-6
            slope = (loss({**w, name: w[name] + bump}) - loss({**w, name: w[name] - bump})) / 2e-6
            assert abs(slope - np.asarray(gradient)[spot]) < 1e-6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x" * 5000)], "doc_id long, text string")
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    assert [r.score for r in qm.fit(docs, none).score(docs).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 0), (2, 1), (2, 1)], "doc_id long, quality int")
    model = qm.fit(docs, some)
    assert all(0 <= r.score <= 1 for r in model.score(docs).collect())
    assert model.score(docs.limit(0)).collect() == []
