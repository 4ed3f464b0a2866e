"""Training sequences as length-delimited binary records with a separate offset index.

A record is

    8 bytes   length of the body, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    body      the document id (8 bytes, signed), the bytes per token id (1 byte), the ids
    4 bytes   masked CRC-32 of the body
    1 byte    a line feed

The line feed lets Spark's text writer produce the files, so they can lie in
any store Spark writes to and a failed task leaves no part of a file behind.
Checksums are masked (rotated and shifted by a constant) because bodies may
hold checksums themselves. A token id takes two bytes where the vocabulary allows it, and
four otherwise. Files hold rising ranges of document ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm.common import read_table, tokenizer_file, written
from streamledger.llm.token_ids import encoder
from streamledger.session import fresh_dir

#: Text bytes that go to one file; records take about as much.
FILE_BYTES = 24_000_000
HEADER, FOOTER = 12, 5


class Record(NamedTuple):
    offset: int
    length: int
    doc_id: int
    ids: bytes


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, width: int = 4) -> bytes:
    """One record of token ids (4 bytes each), kept in ``width`` bytes each."""
    kept = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    body = struct.pack("<qB", doc_id, width) + kept
    size = struct.pack("<Q", len(body))
    return b"".join(
        [size, struct.pack("<I", masked(size)), body, struct.pack("<I", masked(body)), b"\n"]
    )


def record_at(data: bytes | memoryview, offset: int) -> Record:
    """The record that begins at ``offset``; a damaged one raises ValueError."""
    size = bytes(data[offset : offset + 8])
    if len(size) < 8 or struct.unpack_from("<I", data, offset + 8)[0] != masked(size):
        raise ValueError(f"damaged length at byte {offset}")
    end = offset + HEADER + struct.unpack("<Q", size)[0]
    body = bytes(data[offset + HEADER : end])
    if len(data) < end + FOOTER or struct.unpack_from("<I", data, end)[0] != masked(body):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, width = struct.unpack_from("<qB", body)
    ids = body[9:] if width == 4 else np.frombuffer(body, "<u2", offset=9).astype("<u4").tobytes()
    return Record(offset, end + FOOTER - offset, doc_id, ids)


def records(data: bytes) -> Iterator[Record]:
    """All records of one file."""
    view, offset = memoryview(data), 0
    while offset < len(view):
        yield (record := record_at(view, offset))
        offset += record.length


def write_sequences(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None) -> None:
    """Write the token ids of (doc_id, text) rows under ``path``, in order of doc_id.

    ``end_id`` is appended to every document. Null text counts as empty; rows
    with a null doc_id are left out; repeated rows are written repeatedly.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).where("doc_id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0

    def run(batches):
        import pyarrow as pa

        tool = encoder(vocabulary)
        encode = tool.encode
        width = 2 if max(tool.tokenizer.get_vocab_size(), end_id or 0) <= 1 << 16 else 4
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                framed = [
                    frame(i.as_py(), encode(t.as_py()) + end, width)
                    for i, t in zip(part.column(0), part.column(1))
                ]
                # The line feed of each record is the writer's.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[:-1] for f in framed], pa.binary())], names=["value"]
                )

    ordered = rows.repartitionByRange(1 + size // FILE_BYTES, "doc_id").sortWithinPartitions("doc_id")
    framed = ordered.mapInArrow(run, "value binary")
    framed.select(F.col("value").cast("string")).write.text(path)


def _read(make, schema: str):
    def run(batches):
        import pyarrow as pa

        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name, rows, start = path.as_py().rsplit("/", 1)[-1], [], 0
                for record in records(content.as_buffer()):
                    rows.append((name, record.offset, record.length, record.doc_id, start, make(record.ids)))
                    start += len(record.ids) // 4
                    if len(rows) == 2_000:
                        yield _batch(pa, rows, types, schema)
                        rows = []
                yield _batch(pa, rows, types, schema)

    return run


def _batch(pa, rows, types, schema):
    columns = list(zip(*rows)) if rows else [[] for _ in types]
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


READ_SCHEMA = "file string, offset long, length long, doc_id long, start_in_file long, ids binary"


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` with its place and its ids; damage raises an error."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(bytes, READ_SCHEMA), READ_SCHEMA)


def build_index(spark: SparkSession, path: str) -> DataFrame:
    """Offset index of the files under ``path``, one row per record.

    ``file``, ``offset`` and ``length`` say where to seek for a read in any
    order; ``start`` counts the ids of all records before; ``ids_crc32`` is the
    checksum of the record's ids.
    """
    rows = read_sequences(spark, path).select(
        "file", "offset", "length", "doc_id", "start_in_file",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    index = written(rows, "offset-index")
    # One row per file, not per record, meets in this window.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ids_before"))
    return index.join(files, "file").select(
        "doc_id", (F.col("ids_before") + F.col("start_in_file")).alias("start"),
        "n_tokens", "ids_crc32", "file", "offset", "length",
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return the index read back from the files."""
    path = fresh_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    write_sequences(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return build_index(spark, path)
