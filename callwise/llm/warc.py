"""Web archives: write pages as compressed WARC records and read them in splits.

Each record is a gzip member of its own.  A reading task scans its byte range
for the gzip magic number, decodes what follows to see whether a WARC record
begins there, and owns every record that starts inside the range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.texts import stored, utf8
from callwise.session import work_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
SPLIT_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, " \
         "payload_bytes bigint, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI Spark uses."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record_bytes(record_id: str, record_type: str, uri: str | None, refers_to: str | None, digest: str, size: int,
                 payload: bytes) -> bytes:
    """One gzip member.  A revisit has no block; its digest and size are those of
    the payload it stands for."""
    block = payload if record_type == "response" else b""
    headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:page:{quote(record_id)}>",
               "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$&'()*+,/:;=?@[]~"),
               "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to)}>",
               "WARC-Profile": None if record_type == "response"
               else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
               "Payload-Length": str(size), "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int = 100) -> DataFrame:
    """Write every page and return the archives as (file, bytes, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is the response and the others are revisits of it.  Files
    go to a new folder under the shared work folder.  Each attempt of a task
    writes a file of its own, and only files of finished tasks are listed.
    """
    folder = f"{work_dir(pages.sparkSession)}/callwise/archives/{uuid.uuid4().hex}"
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("uri"), utf8(html_col).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))
    rows = rows.join(firsts, "digest", "left").selectExpr(
        "coalesce(string(page), '') AS page", "uri", "if(page <> first, string(first), NULL) AS refers_to", "digest", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path)
        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 100):
                    for page, uri, refers_to, digest, payload in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                        member = record_bytes(page, "response" if refers_to is None else "revisit", uri, refers_to, digest,
                                              len(payload), payload)
                        out.write(member)
                        size, count = size + len(member), count + 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    return stored(rows.mapInArrow(run, "file string, bytes bigint, records bigint"))


class _Member:
    """Reads one gzip member from an open file, a buffer at a time."""

    def __init__(self, source, start: int):
        self.source, self.at, self.unpacker = source, start, zlib.decompressobj(31)

    def read(self, size: int = READ_BYTES) -> bytes:
        self.source.seek(self.at)
        packed = self.source.read(size)
        if not packed and not self.unpacker.eof:
            raise EOFError("a record is cut off")
        out = self.unpacker.decompress(packed)
        self.at += len(packed) - len(self.unpacker.unused_data)
        return out


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """Whole WARC records whose first byte lies from ``start`` up to ``end``."""
    at = start
    while at < end:
        source.seek(at)
        window = source.read(min(READ_BYTES, end - at + len(MAGIC) - 1))
        found = window.find(MAGIC)
        if found < 0:
            if len(window) < len(MAGIC):
                return
            at += len(window) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        member = _Member(source, at)
        try:
            parts = [member.read(1024)]
            valid = parts[0].startswith(b"WARC/")
        except (zlib.error, EOFError):
            valid = False
        if not valid:
            at += 1
            continue
        while not member.unpacker.eof:
            parts.append(member.read())
        yield b"".join(parts)
        at = member.at


def parse_record(record: bytes) -> tuple:
    """The values of RECORD from the text of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    named = {k.lower(): v for k, v in headers.items()}
    payload = rest[:int(named.get("content-length", 0))]
    return (named.get("warc-record-id"), named.get("warc-type"), named.get("warc-target-uri"), named.get("warc-refers-to"),
            named.get("warc-payload-digest"), int(named.get("payload-length", len(payload))), payload)


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives (file, bytes), one row each with the columns
    of RECORD.  Every file is read by as many tasks as it has splits."""
    splits = archives.where("bytes > 0").selectExpr(
        "file", "bytes", f"explode(sequence(0L, bytes - 1, {split_bytes}L)) AS start")
    # The list is short, so without a number all of it would go to one task.
    splits = splits.repartition(max(1, splits.count()))
    names = [f.split()[0] for f in RECORD.split(", ")]
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = open_folder(file)
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for record in records_in(source, start, min(start + split_bytes, size)):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return splits.mapInArrow(run, RECORD)
