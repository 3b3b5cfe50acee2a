"""Archives read back as written; equal payloads are stored once. The small pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os

import zstandard
from pyspark.sql import functions as F

from sparkwright.llm import archives
from sparkwright.llm.archives import fetch_payloads, page_archives, read_archives, write_archives


def _expected(rows, least=0):
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    out = []
    for i, _, html in rows:
        data, own = (html or "").encode(), first.get(html or "")
        again = i is not None and own < i and len(data) >= least
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", own if again else None))
    return sorted(out, key=str)


def _found(df, name="id"):
    return sorted([tuple(r) for r in df.select(name, "payload_bytes", "payload_digest", "record_type", "refers_to").collect()], key=str)


def test_all_pages(spark, sf):
    pages = spark.read.parquet(os.path.join(sf, "pages.parquet")).select("page_id", "url", "html").collect()
    assert _found(page_archives(spark, sf), "page_id") == _expected([tuple(r) for r in pages])


def test_odd_pages_and_seeking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 300)
    rows = [(3, "http://a/é b\r\n", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://b", None), (5, "http://c", ""), (None, "u", "<p>x</p>"),
            (7, "http://d", "\r\n\r\nWARC/1.1 " * 9000), (1, None, "<p>x</p>"), (8, "http://e", "é😀")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    for least, name in ((0, "all"), (1, "some")):
        folder = str(tmp_path / name)
        index = write_archives(pages, folder, least_bytes=least)
        assert _found(read_archives(spark, folder)) == _expected(rows, least)
        assert index.count() == len(rows)
        got = {r.id: bytes(r.payload).decode() for r in fetch_payloads(index.where("id in (1, 7, 8)"), folder).collect()}
        assert got == {1: rows[1][2], 7: rows[5][2], 8: rows[7][2]}
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(tmp_path / "all" / f, "rb"), read_across_frames=True).read()
                     for f in os.listdir(tmp_path / "all") if f.endswith(".zst") and f[0] != ".")
    assert whole.count(b"WARC-Record-ID") == len(rows)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(pages, str(tmp_path / "none")).count() == 0
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
