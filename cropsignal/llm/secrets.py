"""Credentials in text: where they stand, and the text without them.

An Aho-Corasick automaton passes over each text once and reports where a
keyword of a credential begins; only there is a regular expression tried,
anchored at the hit. Tokens that embed a checksum count only if it is right.
Long hexadecimal runs have no keyword and are searched for directly.

All patterns are ASCII, so texts are matched as one character per UTF-8 byte;
positions are turned into code points where a text has any hit.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
#: Credentials without a checksum, by how they begin; the published formats.
_FORMATS = {
    "xox": re.compile(r"xox[abeprs]-(?:[0-9]+-)+[A-Za-z0-9-]{16,}"),
    "aiza": re.compile(r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"),
    "github_pat_": re.compile(r"github_pat_[A-Za-z0-9]{22}_[A-Za-z0-9]{59}(?![A-Za-z0-9_])"),
    "-----begin ": re.compile(r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY)-----(?:[A-Za-z0-9+/=\s:,]|-(?!-))*-----END \1-----"),
}
_WEB_TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Keywords in lower case, with the kind of credential that each may begin.
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
            "apikey": "assign", "api_key": "assign", "akia": "access", "gho_": "issued",
            "ghp_": "issued", "ghs_": "issued", "ghu_": "issued", "ghr_": "issued", "npm_": "issued",
            **dict.fromkeys(_FORMATS, "service"), "eyj": "signed"}
#: assign: a value given to a name such as password; access: an access key id;
#: hex: a long hexadecimal run; issued: a service token with a valid checksum; service: a token or private
#: key of a published format; signed: a web token whose parts decode.
KINDS = ("assign", "access", "hex", "issued", "service", "signed")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def checksum(secret: str) -> str:
    """The CRC-32 of a token's random part in base 62, six digits long."""
    value, digits = zlib.crc32(secret.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _decoded(part: str) -> dict:
    """The fields of one part of a web token; none if it does not decode."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except ValueError:
        return {}
    return fields if isinstance(fields, dict) else {}


def _at(kind: str, text: str, start: int) -> tuple[int, bool]:
    """Where the pattern of ``kind`` ends if it begins at ``start`` (else 0), and whether it counts."""
    if kind == "assign":
        found = _ASSIGN.match(text, start)
        return (found.end(), len(found[2]) >= 6) if found else (0, False)
    if kind == "access":
        found = _ACCESS.match(text, start)
        return (found.end(), found.end() - start >= 20) if found else (0, False)
    if kind == "service":
        found = next(filter(None, (pattern.match(text, start) for pattern in _FORMATS.values())), None)
        return (found.end(), True) if found else (0, False)
    if kind == "signed":
        found = _WEB_TOKEN.match(text, start)
        return (found.end(), "alg" in _decoded(found[1]) and bool(_decoded(found[2]))) if found else (0, False)
    found = _CHECKED.match(text, start)
    return (found.end(), checksum(found[1]) == found[2]) if found else (0, False)


def automaton() -> ahocorasick.Automaton:
    """The keyword automaton."""
    words = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        words.add_word(word, (kind, len(word) - 1))
    words.make_automaton()
    return words


def spans(raw: bytes, words: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every credential, in bytes, in order.

    Per kind, matches are taken from the left and do not overlap.
    """
    text = raw.decode("latin-1")
    found = [(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    hits = sorted((end - back, kind) for end, (kind, back) in words.iter(raw.lower().decode("latin-1")))
    for start, kind in hits:
        if start >= free[kind]:
            end, counts = _at(kind, text, start)
            free[kind] = max(free[kind], end)
            if counts:
                found.append((start, KINDS.index(kind), end))
    return sorted(found)


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, at = wordhash.utf8(column)
    raw = data.tobytes()
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield raw[a:b]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = automaton()
    for batch in wordhash.blocks(batches, "text"):
        rows = []
        for raw in _texts(batch.column("text")):
            found = spans(raw, words)
            if found:
                points = np.cumsum(np.frombuffer(raw + b" ", np.uint8) & 0xC0 != 0x80) - 1
                found = [{"kind": KINDS[k], "start": int(points[a]), "end": int(points[b])}
                         for a, k, b in found]
            rows.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPAN_TYPE)],
                                         ["doc_id", "found"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, found): the credentials of every row's whole text, by start, then kind.

    ``start`` and ``end`` count code points, the end exclusive. A null or empty
    text has none. Each row gives one row, repeated or not; other columns are ignored.
    """
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_find, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, found {SPANS}"))


def written(found: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each stretch of credentials in ``text`` replaced by ``mark``.

    All rows and columns stay as they are otherwise; a null text stays null.
    """
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = automaton()
        for batch in batches:
            column, changed = batch.column(at), {}
            for row, raw in enumerate(_texts(column)):
                clean, upto = [], 0
                for a, _, b in spans(raw, words):
                    if a >= upto:
                        clean += [raw[upto:a], mark.encode()]
                    upto = max(upto, b)
                if clean:
                    changed[row] = b"".join([*clean, raw[upto:]]).decode("utf-8", "replace")
            if changed:
                values = column.to_pylist()
                for row, value in changed.items():
                    values[row] = value
                columns = list(batch.columns)
                columns[at] = pa.array(values, column.type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    return docs.mapInArrow(run, docs.schema)
