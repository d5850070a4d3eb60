"""Web archives: writing, and reading that survives damage.

Each record is a gzip member of its own. Payloads that repeat are stored once;
the others become revisit records that name it. The reader checks every
record (member checksum, lengths, payload digest). After a failed check it
searches for the next member or version line at which a valid record begins,
goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import wordhash
from cropsignal.llm.files import locate, new_file
from cropsignal.llm.stored import stored

#: Shorter payloads are always stored in full.
LEAST_REVISIT = 1000
FILE_BYTES = 256 << 20
_READ = 4 << 20
_STEP = 16 << 10
_END = b"\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_URN = "urn:page:"

_FILES = "path string, n_records bigint, n_bytes bigint"
_FOUND = ("path string, position bigint, n_bytes bigint, error string, record_id string, "
          "record_type string, refers_to string, uri string, payload_digest string, payload_bytes bigint, "
          "doubtful boolean")


def record(key: str, uri: str, payload: bytes | None, digest: str, size: int, refers_to: str | None,
           date: str) -> bytes:
    """One uncompressed record; without a payload it is a revisit of ``refers_to``."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % size
            + (payload or b""))
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_URN}{key}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_URN}{refers_to}>"]
    return "\r\n".join(lines).encode() + _END + http + _END


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", least: int = LEAST_REVISIT) -> DataFrame:
    """Archive every row of ``pages`` under ``folder``; returns the list of files, stored there too.

    Of rows with equal payloads of ``least`` bytes or more, that with the
    largest id is a response and the others revisit it; so rows repeating that
    id are responses as well. A null html is an empty payload, a null url
    ``about:blank``; rows without an id are never revisited.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("string").alias("key"), F.col(page_id).alias("page"),
                        F.coalesce(F.col(url).cast("string"), F.lit("about:blank")).alias("uri"),
                        body.alias("payload"), F.sha1(body).alias("digest"),
                        F.octet_length(body).cast("bigint").alias("size"))
    # Only repeated payloads are looked up. Spark broadcasts this stored table if it is
    # small, and otherwise splits the payloads that many rows share.
    firsts = stored(rows.where(F.col("size") >= least).groupBy("digest")
                    .agg(F.max("page").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    revisit = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    rows = (rows.join(firsts, "digest", "left").withColumn("refers_to", revisit)
            .select("key", "uri", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "digest", "size", "refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count, written, done = None, "", 0, 0, []
        try:
            for batch in wordhash.blocks(batches, "payload"):
                for key, uri, payload, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        path, count, written = new_file(folder, ".warc.gz"), 0, 0
                        system, inner = locate(path)
                        out = system.open_output_stream(inner, compression=None)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    plain = record(key or "", quote(uri, safe="%/:=&?~#+!$,;'@()*[]"), payload, *rest, date)
                    member = packer.compress(plain) + packer.flush()
                    out.write(member)
                    count, written = count + 1, written + len(member)
                    if written >= FILE_BYTES:
                        out.close()
                        out = None
                        done.append((path, count, written))
            if out is not None:
                done.append((path, count, written))
        finally:
            if out is not None:
                out.close()
        columns = list(zip(*done)) or [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()])],
            ["path", "n_records", "n_bytes"])

    rows.mapInArrow(run, _FILES).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


class _Source:
    """An open file read through a window that moves along."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.begin, self.window = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        """The bytes from ``at`` on, ``n`` at most; fewer only at the end of the file."""
        if not self.begin <= at or at + n > self.begin + len(self.window):
            if at + n > self.size:
                n = max(0, self.size - at)
            if not self.begin <= at or at + n > self.begin + len(self.window):
                self.file.seek(at)
                self.begin, self.window = at, self.file.read(max(n, _READ))
        return self.window[at - self.begin:at - self.begin + n]

    def find(self, at: int) -> Iterator[int]:
        """Positions from ``at`` on at which a gzip member or a version line may begin."""
        while at < self.size:
            part = self.read(at, _READ)
            hits = set()
            for mark in (_GZIP, _VERSION):
                place = part.find(mark)
                while place >= 0:
                    hits.add(place)
                    place = part.find(mark, place + 1)
            yield from (at + hit for hit in sorted(hits))
            at += max(1, len(part) - len(_VERSION) + 1)


def _member(source: _Source, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; zlib checks its length and CRC."""
    packed, parts = zlib.decompressobj(31), []
    while not packed.eof:
        part = source.read(at, _STEP)
        if not part:
            raise ValueError("the file ends within a member")
        parts.append(packed.decompress(part))
        at += len(part)
    return b"".join(parts), at - len(packed.unused_data)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _extent(source: _Source, at: int) -> int:
    """Where the uncompressed record at ``at`` ends by its own header, which may be of any length."""
    size = _STEP
    while True:
        head = source.read(at, size)
        if not head.startswith(_VERSION):
            raise ValueError("not a record")
        if _END in head:
            break
        if len(head) < size:
            raise ValueError("the file ends within a header")
        size *= 2
    lines = head[:head.find(_END)]
    length = _headers(lines).get("content-length", "")
    if not length.isdigit():
        raise ValueError("no length")
    end = at + len(lines) + 2 * len(_END) + int(length)
    if end > source.size:
        raise ValueError("the file ends within a record")
    return end


def _plain(source: _Source, at: int) -> tuple[bytes, int]:
    """Content and end of the uncompressed record at ``at``."""
    end = _extent(source, at)
    return source.read(at, end - at), end


def parsed(content: bytes) -> dict:
    """The fields of a record; an error if any check fails."""
    head, found, block = content.partition(_END)
    fields = _headers(head)
    if not (content.startswith(_VERSION) and found and {"warc-type", "warc-record-id"} <= fields.keys()):
        raise ValueError("not a record")
    if not block.endswith(_END) or fields.get("content-length") != str(len(block) - len(_END)):
        raise ValueError("wrong length")
    http, _, payload = block[:-len(_END)].partition(_END)
    if not fields.get("content-type", "").startswith("application/http"):
        http, payload = b"", block[:-len(_END)]
    digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    stated = fields.get("warc-payload-digest", "")
    stated = base64.b32decode(stated[5:]).hex() if stated.startswith("sha1:") and len(stated) == 37 else None
    if fields["warc-type"] == "revisit":
        length = _headers(http).get("content-length", "")
        digest, size = stated, int(length) if length.isdigit() else None
    elif stated not in (None, digest):
        raise ValueError("wrong payload digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload}


def _within(content: bytes) -> list[dict]:
    """The records of one gzip member, which may hold several, and the gaps between them."""
    try:
        return [parsed(content)]
    except ValueError:
        found = list(salvage(pa.BufferReader(content)))
        if all("error" in x for x in found):
            raise
        return found


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """Every valid record of a file in order, and between them the gaps (with ``error``).

    After a damaged record the search goes on where that record should end, and
    if nothing valid begins there, at every possible start. A record found
    within the stated length of a damaged one may be quoted text and is marked
    ``doubtful``. Records and gaps within one gzip member share its position,
    and the first of them has its length.
    """
    source, at, gap, error, stated = _Source(file), 0, None, "", 0
    candidates: Iterator[int] | None = None
    while at < source.size:
        packed = source.read(at, 2) == _GZIP[:2]
        try:
            content, end = (_member if packed else _plain)(source, at)
            found = _within(content) if packed else [parsed(content)]
        except (ValueError, zlib.error) as problem:
            if gap is None:
                gap, error, candidates, stated = at, str(problem), source.find(at + 1), 0
                if not packed:
                    try:
                        stated = _extent(source, at)
                    except ValueError:
                        pass
                at = stated or next(candidates, source.size)
            else:
                at = next(candidates, source.size)
            continue
        if gap is not None:
            yield {"position": gap, "n_bytes": at - gap, "error": error}
            gap = None
        for k, fields in enumerate(found):
            yield {"doubtful": at < stated, **fields, "position": at, "n_bytes": 0 if k else end - at}
        at = end
    if gap is not None:
        yield {"position": gap, "n_bytes": source.size - gap, "error": error}


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """All records and gaps of the archives in column ``path``, a task for each file.

    A gap has an ``error`` and no record fields. ``payload`` holds the content
    if ``payloads`` is set. An empty archive gives no rows.
    """
    names = _FOUND + (", payload binary" if payloads else "")
    columns = [n.split()[0] for n in names.split(", ")]
    numbers = {"position", "n_bytes", "payload_bytes"}
    special = {"payload": pa.binary(), "doubtful": pa.bool_()}
    kinds = [pa.int64() if c in numbers else special.get(c, pa.string()) for c in columns]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], k) for c, k in zip(columns, kinds)],
                                          columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, inner = locate(path)
            with system.open_input_file(inner) as file:
                rows, size = [], 0
                for found in salvage(file):
                    size += found.get("payload_bytes") or 0
                    if not payloads:
                        found.pop("payload", None)
                    rows.append({"path": path, **found})
                    if size > _READ or len(rows) == 10_000:
                        yield batch(rows)
                        rows, size = [], 0
                yield batch(rows)

    return (files.select("path").repartition(max(1, min(files.count(), 10_000)), "path")
            .mapInArrow(run, names))


def page_key(column: str, kind: str = "bigint"):
    """The page id within a record id."""
    return F.nullif(F.substring(column, len(_URN) + 1, 1_000), F.lit("")).cast(kind)
