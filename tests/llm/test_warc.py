"""Archives: exact round trip, and recovery from damage made on purpose."""

import hashlib
import random

import pyarrow as pa
import pytest

from cropsignal.llm import warc


def rows_of(files):
    return warc.read_archives(files, payloads=True).collect()


def test_round_trip(spark, tmp_path):
    long, other = "é" * 600, "x" * 1000
    pages = [(1, "http://a.b/c d\n", long), (2, None, long), (3, "http://a.b/", other), (4, "u", None), (5, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (9, "u", other), (9, "u", other), (None, "u", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    got = rows_of(warc.write_archives(table, str(tmp_path / "a")))
    key = lambda r: int(r.record_id[9:]) if r.record_id[9:] else None
    assert all(r.error is None for r in got) and len(got) == len(pages)
    by_id = {key(r): r for r in got}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = by_id[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (payload if r.record_type == "response" else b"")
    refers = {k: r.refers_to for k, r in by_id.items() if r.record_type == "revisit"}
    assert refers == {1: "urn:page:2", None: "urn:page:2", 3: "urn:page:9"}
    assert rows_of(warc.write_archives(table.limit(0), str(tmp_path / "b"))) == []


@pytest.mark.parametrize("packed", [True, False])
def test_recovery(packed):
    import zlib

    rng = random.Random(3)

    def member(i):
        payload = f"page {i} WARC/1.0 ".encode() + rng.randbytes(300)
        plain = warc.record(str(i), "u", payload, hashlib.sha1(payload).hexdigest(), len(payload), None, "2020-01-01T00:00:00Z")
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(plain) + packer.flush() if packed else plain

    def read(data):
        found = list(warc.salvage(pa.BufferReader(bytes(data))))
        assert sum(f["n_bytes"] for f in found) == len(data)  # nothing unaccounted for
        return [f.get("record_id", "gap")[9:] or "gap" for f in found], [f for f in found if "error" in f]

    members = [member(i) for i in range(6)]
    whole = b"".join(members)
    assert read(whole) == ([*"012345"], [])
    second = len(members[0])
    hurt = bytearray(whole)
    hurt[second + len(members[1]) // 2 + 60] ^= 255
    names, gaps = read(hurt)
    assert names == ["0", "gap", *"2345"] and gaps[0]["position"] == second and gaps[0]["n_bytes"] == len(members[1])
    assert read(whole[:second] + b"junk\x1f\x8b\x08junk" + whole[second:])[0] == ["0", "gap", *"12345"]
    assert read(whole[10:])[0] == ["gap", *"12345"]
    assert read(whole[:-5])[0] == [*"01234", "gap"]
    assert read(b"") == ([], []) and read(b"nothing")[0] == ["gap"]


def plain_record(key, payload, version=b"WARC/1.1", uri="u"):
    made = warc.record(key, uri, payload, hashlib.sha1(payload).hexdigest(), len(payload), None, "2020-01-01T00:00:00Z")
    return made.replace(b"WARC/1.1", version, 1)


def salvaged(data):
    found = list(warc.salvage(pa.BufferReader(data)))
    assert sum(f["n_bytes"] for f in found) == len(data)
    return [(f.get("record_id", "gap")[9:] or "gap", bool(f.get("doubtful"))) for f in found]


def test_several_records_in_one_member():
    import gzip

    records = [plain_record(str(i), b"page %d" % i) for i in range(3)]
    other = gzip.compress(plain_record("9", b"last"))
    assert salvaged(gzip.compress(b"".join(records)) + other) == [(k, False) for k in "0129"]
    records[1] = records[1].replace(b"page 1", b"page 7")
    assert salvaged(gzip.compress(b"".join(records)) + other) == [(k, False) for k in ("0", "gap", "2", "9")]
    assert salvaged(gzip.compress(b"no record") + other) == [("gap", False), ("9", False)]


def test_long_headers_and_old_versions():
    records = [plain_record("1", b"a", uri="u" * 200_000), plain_record("2", b"b", b"WARC/0.18"), plain_record("3", b"c", b"WARC/1.0")]
    assert salvaged(b"".join(records)) == [("1", False), ("2", False), ("3", False)]


def test_records_quoted_in_a_damaged_one_are_not_taken_for_others():
    quoted, after = plain_record("8", b"inner"), plain_record("2", b"b")
    hurt = plain_record("1", b"before " + quoted).replace(b"before", b"harmed")
    assert salvaged(hurt + after) == [("gap", False), ("2", False)]
    # Without the next record in its place, what is found may be quoted.
    assert salvaged(hurt + b"junk" + after) == [("gap", False), ("8", True), ("gap", False), ("2", False)]
