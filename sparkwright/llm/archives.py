"""Web archives in seekable Zstandard bundles.

Pages become WARC 1.1 records. Records are packed into independent Zstandard frames, and each bundle
ends with a seek table in a skippable frame (the public seekable format), so that one record can be
read by decompressing one frame. Equal payloads are stored once; later pages revisit the first.

Bundles are written by the tasks, each under a name that depends on its partition alone and is given
when the file is complete: a repeated task replaces a bundle by an equal one. Any file system that
pyarrow can open will do.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import configure, stored, work_dir
from sparkwright.sources.tables import read_table

FRAME_BYTES = 1 << 20  # records of one frame, before compression; a longer record has its own
BUNDLE_BYTES = 1 << 28  # compressed size after which a task starts another bundle
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "id long, bundle string, frame_offset long, frame_size long, record_offset long, record_size long"
RECORD = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlparse(path).path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record: a response, or a revisit of page ``first`` without the payload."""
    name = "" if page is None else page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {f'urn:page:{name}' if url is None else quote(url, safe=''';/?:@&=+$,#%[]!~*'()''')}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, bytes, int]:
    """Fields (as in ``RECORD``), payload and end of the record that starts at ``at``."""
    start = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at:start - 4].decode().split("\r\n")[1:])
    end = start + int(head["Content-Length"])
    http = data.index(b"\r\n\r\n", start, end) + 4
    size = int(re.search(rb"\r\nContent-Length: (\d+)", data[start:http])[1])
    payload, digest = data[http:end], head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
    page, first = (re.search(r"page:(\d*-?\d+)", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    url = head["WARC-Target-URI"]
    fields = {"id": page and int(page[1]), "url": None if url.startswith("urn:page:") else url, "record_type": head["WARC-Type"],
              "refers_to": first and int(first[1]), "payload_bytes": size, "payload_digest": digest}
    return fields, payload, end + 4


class _Bundle:
    """Writes frames and, at the end, their seek table."""

    def __init__(self, folder: str, name: str) -> None:
        self.files, root = _place(folder)
        self.name, self.path, self.draft = name, f"{root}/{name}", f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
        self.out, self.size, self.frames = self.files.open_output_stream(self.draft, compression=None), 0, []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, records: list[tuple[int | None, bytes]]) -> list[tuple]:
        whole = b"".join(r for _, r in records)
        packed = self.packer.compress(whole)
        self.out.write(packed)
        rows, at = [], 0
        for page, record in records:
            rows.append((page, self.name, self.size, len(packed), at, len(record)))
            at += len(record)
        self.frames.append((len(packed), len(whole)))
        self.size += len(packed)
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        self.files.move(self.draft, self.path)


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, bundle, waiting, size = TaskContext.get().partitionId(), 0, None, [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                page, url, text, first = (c[k].as_py() for c in batch.columns)
                record = record_bytes(page, url, text.encode(), first, date)
                waiting.append((page, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    bundle = bundle or _Bundle(folder, f"part-{part:05d}-{number:04d}.warc.zst")
                    yield _rows(bundle.add(waiting), INDEX)
                    waiting, size = [], 0
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle, number = None, number + 1
        if waiting:
            bundle = bundle or _Bundle(folder, f"part-{part:05d}-{number:04d}.warc.zst")
            yield _rows(bundle.add(waiting), INDEX)
        if bundle:
            bundle.close()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into ``folder`` and return the index: where each record lies.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest id is the
    response and the others revisit it. A null payload is empty, a null URL becomes a name made from
    the id, and a page without an id is always a response. Rows that repeat the smallest id of their
    payload are responses too. Other columns are ignored.
    """
    spark = configure(pages.sparkSession)
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("payload"))
    known = rows.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull()).select("id", F.sha2("payload", 256).alias("digest"))
    known = stored(known, "payload-digests")
    first = known.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    revisits = known.join(first, "digest").where("id > first").select("id", "digest", "first").distinct()
    same = F.sha2("payload", 256) == F.col("digest")
    placed = (rows.join(revisits, "id", "left").select("id", "url", "payload", F.when(same, F.col("first")).alias("first"))
              .sortWithinPartitions("id", "url", "payload"))
    files, root = _place(folder)
    files.create_dir(root, recursive=True)
    return stored(placed.mapInArrow(_written(folder, date), INDEX), "archive-index")


def _frames(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Offsets and sizes of the frames, from the seek table at the end."""
    end = source.size()
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    source.seek(end - 9 - 8 * count)
    sizes = [struct.unpack("<II", source.read(8))[0] for _ in range(count)]
    return list(zip(accumulate(sizes, initial=0), sizes))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = _place(path)
            with files.open_input_file(name) as source:
                for offset, size in _frames(source):
                    source.seek(offset)
                    data, at, rows = unpack.decompress(source.read(size)), 0, []
                    while at < len(data):
                        fields, _, at = parse_record(data, at)
                        rows.append(tuple(fields.values()))
                    yield _rows(rows, RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the bundles in ``folder``, checked against their digests; see ``RECORD``."""
    bundles = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    return bundles.mapInArrow(_read, RECORD)


def fetch_payloads(index: DataFrame, folder: str) -> DataFrame:
    """Payloads of some index rows: ``id, payload``; reads one frame for each row. Revisits are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                files, root = _place(folder)
                with files.open_input_file(os.path.join(root, row["bundle"])) as source:
                    source.seek(row["frame_offset"])
                    data = unpack.decompress(source.read(row["frame_size"]))
                yield _rows([(row["id"], parse_record(data, row["record_offset"])[1])], "id long, payload binary")
    return index.mapInArrow(run, "id long, payload binary")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and read the bundles back."""
    folder = work_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
