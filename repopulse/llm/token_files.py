"""Token ids in binary files: framed, checksummed records and a separate offset index.

A record is the length of its body (8 bytes), the masked CRC-32 of those bytes (4), the body, its
masked CRC-32 (4) and a line feed.  The body is the document id (8 bytes, signed; the smallest
number stands for a missing id) and the token ids, 2 or 4 bytes each.  All numbers are little-endian.
Checksums are masked, because a checksum of data that holds checksums is weak.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.binary_files import partitions_needed, read_files, write_records
from repopulse.llm.tokenizing import TextEncoder, portions

NO_ID = -(1 << 63)
FRAME = 17  # bytes of a record besides its body
INDEX_SCHEMA = "doc_id long, file string, position long, bytes long, in_file long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(body: bytes) -> bytes:
    length = struct.pack("<Q", len(body))
    return length + masked_crc(length) + body + masked_crc(body) + b"\n"


def unframe(data: bytes, at: int) -> tuple[bytes, int]:
    """The body of the record at ``at`` and where the next one starts; ValueError if damaged."""
    head = data[at:at + 8]
    if masked_crc(head) != data[at + 8:at + 12]:
        raise ValueError(f"the length at byte {at} is damaged")
    stop = at + 12 + struct.unpack("<Q", head)[0]
    body = data[at + 12:stop]
    if masked_crc(body) != data[stop:stop + 4]:
        raise ValueError(f"the record at byte {at} is damaged")
    return body, stop + 5


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> int:
    """Write the ids of all ``docs`` (doc_id, text) in ascending doc_id order; bytes of an id.

    Every document ends with ``end_id``; a null text has only that.  Documents without an id
    come first.  Each file holds a range of ids, and the numbers in file names are in the order of the ranges.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = TextEncoder.load(tokenizer).id_type.itemsize

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(source.value)
        end = np.array([end_id], encoder.id_type).tobytes()
        for whole in batches:
            for batch in portions(whole):
                names, texts = (c.to_pylist() for c in batch.columns)
                found = encoder.encode([t or "" for t in texts])
                yield pa.RecordBatch.from_arrays([pa.array([
                    frame(struct.pack("<q", NO_ID if n is None else n) + ids + end)
                    for n, ids in zip(names, found)], pa.binary())], ["record"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = (docs.repartitionByRange(*partitions_needed(docs, F.octet_length("text")), "doc_id")
               .sortWithinPartitions("doc_id"))
    write_records(ordered.mapInArrow(pack, "record binary"), "record", path, "\n")
    return width


def build_index(spark: SparkSession, path: str, id_bytes: int) -> DataFrame:
    """One row per record, read and checked from the files under ``path``.

    Columns: doc_id, file, position and bytes (where the record stands), start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as 32-bit integers).  Store it as a
    table beside the files to read records in any order.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                data, at, before, rows = content.as_py(), 0, 0, []
                while at < len(data):
                    body, after = unframe(data, at)
                    ids = np.frombuffer(body, f"<u{id_bytes}", offset=8).astype("<u4")
                    name = struct.unpack_from("<q", body)[0]
                    rows.append((None if name == NO_ID else name, file.as_py(), at, after - at, before, len(ids),
                                 zlib.crc32(ids.tobytes())))
                    at, before = after, before + len(ids)
                if rows:
                    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        [f.split()[0] for f in INDEX_SCHEMA.split(", ")])

    found = read_files(spark, path).mapInArrow(scan, INDEX_SCHEMA)
    # One row per file is left to order, so a single task is enough.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy(F.split("file", "-")[1].cast("long")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    return (found.join(F.broadcast(files), "file")
            .select("doc_id", "file", "position", "bytes", (F.col("earlier") + F.col("in_file")).alias("start"),
                    "n_tokens", "ids_crc32"))


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame, id_bytes: int) -> DataFrame:
    """(doc_id, ids) of the index rows in ``wanted``, taken straight from their positions."""
    @F.arrow_udf("array<long>")
    def ids(records: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(unframe(r, 0)[0], f"<u{id_bytes}", offset=8).astype(np.int64)
                         for r in records.to_pylist()], pa.list_(pa.int64()))

    places = wanted.groupBy("file").agg(F.collect_list(F.struct("doc_id", "position", "bytes")).alias("places"))
    return (read_files(spark, path).join(places, "file")
            .select(F.explode(F.transform("places", lambda p: F.struct(
                p["doc_id"].alias("doc_id"),
                F.substring("content", (p["position"] + 1).cast("int"), p["bytes"].cast("int")).alias("record"))))
                .alias("r"))
            .select("r.doc_id", ids(F.col("r.record")).alias("ids")))
