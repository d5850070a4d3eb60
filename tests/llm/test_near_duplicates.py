"""Near-duplicate groups against all pairs."""

import random

from cropsignal.llm import near_duplicates as grouping
from cropsignal.llm.components import components
from cropsignal.llm.near_duplicates import near_duplicates


def compared(docs):
    """Component of every id, from the exact similarity of all pairs."""
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    text = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 4) for _ in range(n)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "one two three"), (6, "É b"), (7, "é b")]
    for _ in range(12):
        base = text(rng.choice([8, 40, 150]))
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "new"
            docs.append((len(docs), " ".join(copy)))
    rows = [(i, t, 0, "x") for i, t in docs]
    table = spark.createDataFrame(rows + rows[-1:], "doc_id int, text string, node int, keys string")
    got = near_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == compared(docs)
    assert len(got) == len(docs) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pages_of_one_template(spark, monkeypatch):
    """Made-up pages that share most of their text, some of them alike enough to be linked."""
    monkeypatch.setattr(grouping, "CROWD", 5)
    rng = random.Random(3)
    frame = [f"frame{k}" for k in range(90)]
    docs = []
    for _ in range(90):
        own = [f"own{rng.randrange(10 ** 6)}" for _ in range(rng.choice([6, 12, 14, 18, 24]))]
        docs.append((len(docs), " ".join(frame + own)))
        if rng.random() < 0.3:
            docs.append((len(docs), " ".join(frame[rng.randrange(12):] + own + ["end"] * rng.randrange(9))))
    table = spark.createDataFrame(docs + docs[:3], "doc_id long, text string")
    got = near_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == compared(docs)
    assert 1 < len({r.component_id for r in got}) < len(docs)


def test_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (None, "z")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(table).collect()}
    assert got == {(None, 5, False), (5, 5, True), (None, None, True)}
    assert near_duplicates(table.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 70), (80, 81)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 80: 80, 81: 80}
