"""WARC archives: a writer that stores equal payloads once, and a reader that salvages.

Records are written as one gzip member each.  The reader checks every member: it must unpack,
start with a version line, have the length it says and match its block digest.  After a failed
check it looks for the next member, or version line in uncompressed files, that passes, goes on
from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.binary_files import partitions_needed, read_files, write_records

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
LEAST_SHARED = 100  # bytes of a payload from which equal ones are stored once
RECORD_FIELDS = ("record_id string, record_type string, target string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")
READ_SCHEMA = f"file string, start long, stop long, problem string, {RECORD_FIELDS}"


@dataclass(frozen=True)
class Record:
    record_id: str
    record_type: str
    target: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def _one_line(text: str | None) -> str:
    """A header value; line breaks would end the header."""
    return re.sub(r"[\r\n]+", " ", text or "")


def pack_record(record_id: str, target: str | None, refers_to: str | None, digest: str,
                payload: bytes) -> bytes:
    """One record as a gzip member that ends in a zero byte.

    A revisit has the HTTP headers of the response it stands for, without the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:record:{_one_line(record_id)}>"), ("WARC-Target-URI", _one_line(target)),
               ("WARC-Payload-Digest", f"sha256:{digest}"),
               ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
               ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:record:{_one_line(refers_to)}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers.append(("Content-Length", str(len(block))))
    head = VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n"
    packer = zlib.compressobj(3, wbits=31)
    member = packer.compress(head + block + b"\r\n\r\n") + packer.flush()
    # A member ends with its size, whose last byte is zero below 16 MB; else padding is allowed.
    return member if member[-1] == 0 else member + b"\0"


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record whose version line stands at ``at``, and where it ends; ValueError if damaged."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION + b"\r\n", at) or end < 0:
        raise ValueError("no version line and header")
    headers = dict(line.split(": ", 1) for line in
                   data[at:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    try:
        start, length = end + 4, int(headers["Content-Length"])
        block = data[start:start + length]
        if len(block) < length or data[start + length:start + length + 4] != b"\r\n\r\n":
            raise ValueError("length does not fit")
        if headers["WARC-Block-Digest"] != "sha256:" + hashlib.sha256(block).hexdigest():
            raise ValueError("block digest differs")
        http, payload = block.split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        revisit = headers["WARC-Type"] == "revisit"
        urn = lambda name: headers[name].removeprefix("<urn:record:").removesuffix(">")
        return Record(urn("WARC-Record-ID"), headers["WARC-Type"], headers["WARC-Target-URI"] or None,
                      urn("WARC-Refers-To") if revisit else None,
                      headers["WARC-Payload-Digest"].removeprefix("sha256:"), size,
                      None if revisit else payload), start + length + 4
    except (KeyError, TypeError) as missing:
        raise ValueError(f"header is incomplete: {missing}") from missing


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at`` and where it ends, with padding."""
    engine, out, place = zlib.decompressobj(wbits=31), [], at
    while not engine.eof:
        chunk = data[place:place + 65536]
        if not chunk:
            raise ValueError("member is cut off")
        try:
            out.append(engine.decompress(chunk))
        except zlib.error as broken:
            raise ValueError(str(broken)) from broken
        place += len(chunk)
    place -= len(engine.unused_data)
    while data[place:place + 1] == b"\0":
        place += 1
    return b"".join(out), place


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, Record | None]]:
    """(start, stop, problem, record) for every record and every damaged gap of an archive."""
    at, bad_from, problem = 0, None, None
    following = dict.fromkeys((MEMBER, VERSION), -1)  # where each marker stands next
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                text, stop = _unpack(data, at)
                record, end = parse_record(text)
                if end != len(text):
                    raise ValueError("member holds more than a record")
            else:
                record, stop = parse_record(data, at)
        except ValueError as broken:
            if bad_from is None:
                bad_from, problem = at, str(broken)
            for marker, place in following.items():
                if place <= at:
                    found = data.find(marker, at + 1)
                    following[marker] = found if found >= 0 else len(data)
            at = min(following.values())
            continue
        if bad_from is not None:
            yield bad_from, at, problem, None
            bad_from = None
        yield at, stop, None, record
        at = stop
    if bad_from is not None:
        yield bad_from, len(data), problem, None


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into new files under ``path``.

    The payload is the html in UTF-8, a null one empty.  Of equal payloads of at least
    ``LEAST_SHARED`` bytes the one with the smallest page_id is stored and the others refer to
    it.  Rows without a page_id are always stored in full, under an empty id.  Which payloads
    are equal is decided on their digests alone; no group of equal pages is gathered.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    linked = rows.join(first, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url",
        F.when(F.col("first_id") < F.col("page_id"), F.col("first_id").cast("string")).alias("refers_to"),
        "digest", "payload")
    if more := partitions_needed(rows, F.octet_length("payload")):
        linked = linked.repartition(*more)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                columns = [c.to_pylist() for c in whole.slice(at, 512).columns]
                yield pa.RecordBatch.from_arrays([pa.array(
                    [pack_record(page or "", *rest) for page, *rest in zip(*columns)], pa.binary())], ["record"])

    write_records(linked.mapInArrow(pack, "record binary"), "record", path, "\0")


def read_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, gaps) of all archive files under ``path``.

    ``records`` has file, start, stop and the record's fields; ``gaps`` lists the byte ranges
    that were skipped, each with the first check that failed there.  Compressed and plain files
    may be mixed.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = (None,) * 7
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                rows = []
                for start, stop, problem, r in salvage(data.as_py()):
                    rows.append((file.as_py(), start, stop, problem, *(none if r is None else (
                        r.record_id, r.record_type, r.target, r.refers_to, r.payload_digest,
                        r.payload_bytes, r.payload))))
                    if len(rows) == 512:
                        yield to_batch(rows)
                        rows = []
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        names = [f.split()[0] for f in READ_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    found = read_files(spark, path).mapInArrow(parse, READ_SCHEMA)
    return found.where("problem IS NULL").drop("problem"), found.where("problem IS NOT NULL").select(
        "file", "start", "stop", "problem")
