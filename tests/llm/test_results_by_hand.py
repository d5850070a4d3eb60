"""Every column of the jobs' results against plain Python, on the small table with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cropsignal.llm import queries

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def base(data_dir):
    path = data_dir / "odd"
    return str(path if path.exists() else data_dir.parent / "odd")


@pytest.fixture(scope="module")
def docs(spark, base):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{base}/documents.parquet").collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same(found, columns, wanted):
    rows = [tuple(r[c] for c in columns) for r in found.select(*columns).collect()]
    assert Counter(rows) == Counter(wanted)


def test_archived_pages(spark, base):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{base}/pages.parquet").collect()]
    last = {}
    for page, html in pages:
        if len(html) >= 1000 and page is not None:
            last[html] = max(page, last.get(html, page))
    wanted = [(page, len(html), hashlib.sha1(html).hexdigest(), *(
        ("response", None) if last.get(html, page) == page else ("revisit", last[html]))) for page, html in pages]
    same(queries.archived_pages(spark, base), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], wanted)


def test_token_records(spark, base, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, wanted = 0, []
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        wanted.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(queries.token_records(spark, base), ["doc_id", "start", "n_tokens", "ids_crc32"], wanted)


def test_rule_verdicts(spark, base, docs):
    wanted = []
    for doc, text in docs:
        words = SPACES.findall(text)
        lines = Counter(line for line in text.split("\n") if SPACES.search(line))
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)})
        wanted.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       sum(n - 1 for n in lines.values()), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)))
    found = queries.rule_verdicts(spark, base)
    same(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], wanted)
    assert found.where("base_failed and kept").isEmpty()


def test_document_secrets(spark, base, docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    wanted = []
    for doc, text in docs:
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(f[2] for f in found)
        wanted.append((doc, kinds["assign"], kinds["access"], kinds["hex"],
                       sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))))
    same(queries.document_secrets(spark, base), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], wanted)


def test_benchmark_contamination(spark, base, docs):
    windows = {}
    for item in spark.read.parquet(f"{base}/benchmark.parquet").collect():
        words = LETTERS.findall(lower(item.text or ""))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item.item_id)
    sizes, wanted = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, items = LETTERS.findall(lower(text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        wanted.append((doc, len(words), len(hit), len(items), sha(",".join(sorted(str(i) for i in items if i is not None))),
                       len(hit) > 0 and 20 * len(hit) >= len(words)))
    same(queries.benchmark_contamination(spark, base),
         ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"], wanted)


def test_near_duplicate_groups(spark, base, docs):
    sets = []
    for _, text in docs:
        words = SPACES.findall(lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if docs[i][0] == docs[j][0] and a == b or a and b and min(len(a), len(b)) * 4 >= 3 * max(len(a), len(b)) and (
                    100 * len(a & b) >= 75 * len(a | b)):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[root(i)] = min(doc, least.get(root(i), doc))
    wanted = {(doc, len(sets[i]), least[root(i)], doc == least[root(i)]) for i, (doc, _) in enumerate(docs)}
    same(queries.near_duplicate_groups(spark, base), ["doc_id", "n_shingles", "component_id", "kept"], wanted)
