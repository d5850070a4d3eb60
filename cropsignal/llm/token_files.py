"""Token sequences as length-delimited binary records.

A record is framed as: payload length (8 bytes), masked CRC-32 of the length
(4), payload, masked CRC-32 of the payload (4), all little-endian. The payload
is one flag byte (1 if the key is not null), the width of an id in bytes (1),
the key (8) and the ids. Files hold the records in key order; a separate index
table gives each record's file and offset, so that readers can shuffle.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm import wordhash
from cropsignal.llm.chunk_encoding import ChunkEncoder
from cropsignal.llm.files import locate, new_file

FILE_BYTES = 256 << 20
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<BBq")
_INDEX = ("doc_id bigint, path string, part int, nth int, position bigint, record_bytes bigint, "
          "n_tokens bigint")


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant so that a stored checksum is not taken for data."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(key: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    payload = _KEY.pack(key is not None, ids.itemsize, key or 0) + ids.tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))])


def unframed(read, where: str) -> tuple[int | None, np.ndarray] | None:
    """The next record that ``read`` (bytes wanted -> bytes) gives, or None at the end."""
    head = read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError(f"damaged record length in {where}")
    size = _HEAD.unpack(head)[0]
    body = read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError(f"damaged record in {where}")
    filled, width, key = _KEY.unpack_from(body)
    return (key if filled else None), np.frombuffer(body, f"<u{width}", offset=_KEY.size,
                                                    count=(size - _KEY.size) // width)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the records in order of ``doc_id``.

    Returns the index table, stored under ``folder``. A null text counts as
    empty, so its record holds ``end_id`` alone; null ids come first, and rows
    with equal ids are ordered by text. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(tokenizer)
        wide = encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        part, nth, path, out, written = TaskContext.get().partitionId(), -1, None, None, FILE_BYTES
        try:
            for batch in wordhash.blocks(batches, "text"):
                ids, at = encoder.encode(*wordhash.utf8(batch.column("text")))
                rows = []
                for row, key in enumerate(batch.column("doc_id").to_pylist()):
                    if written >= FILE_BYTES:
                        if out:
                            out.close()
                        nth, written, path = nth + 1, 0, new_file(f"{folder}/data", ".tokens")
                        system, inner = locate(path)
                        out = system.open_output_stream(inner, compression=None)
                    record = framed(key, np.append(ids[at[row]:at[row + 1]], end_id)
                                    .astype("<u4" if wide else "<u2"))
                    out.write(record)
                    rows.append((key, path, part, nth, written, len(record), int(at[row + 1] - at[row]) + 1))
                    written += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), [pa.int64(), pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * 3])],
                    ["doc_id", "path", "part", "nth", "position", "record_bytes", "n_tokens"])
        finally:
            if out:
                out.close()

    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, _INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record of the indexed files, read in full.

    ``start`` counts the ids of all records before; the checksum is taken over
    the ids as unsigned 32-bit little-endian integers. Damage raises an error.
    """
    order = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of some hundred megabytes: the running total is over a short list.
    files = (index.groupBy("part", "nth", "path").agg(F.sum("n_tokens").alias("ids"))
             .select("path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, inner = locate(path)
                with system.open_input_stream(inner, compression=None, buffer_size=1 << 20) as source:
                    rows = []
                    while record := unframed(source.read, path):
                        key, ids = record
                        rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                    yield _rows(rows)

    spread = _one_task_each(files)
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _one_task_each(files: DataFrame) -> DataFrame:
    """Deal files out evenly; their number is known once they are written."""
    count = files.count()
    return files.repartition(max(1, min(count, 10_000)), "path")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_shuffled(index: DataFrame, seed: int) -> DataFrame:
    """(doc_id, ids) of every record in an order that depends on ``seed``, through the offset index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                keys, values = [], []
                for path, position, size in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                    system, inner = locate(path)
                    with system.open_input_file(inner) as source:
                        record = pa.BufferReader(source.read_at(size, position))
                    key, ids = unframed(record.read, path)
                    keys.append(key)
                    values.append(ids.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                                                 ["doc_id", "ids"])

    draw = F.xxhash64(F.lit(seed), "path", "position")
    return (index.select("path", "position", "record_bytes", draw.alias("draw"))
            .repartitionByRange("draw").sortWithinPartitions("draw")
            .select("path", "position", "record_bytes").mapInArrow(run, "doc_id bigint, ids array<bigint>"))
