"""The id store of the sale stream. Ids are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sparkwright.streaming import seen_ids
from sparkwright.streaming.seen_ids import SeenIds


def _ids(spark, first, last):
    return spark.range(first, last).select(F.sha2(F.col("id").cast("string"), 256).alias("message_id"))


def _bytes_read(spark, action) -> int:
    def read():
        return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
    before = read()
    action()
    return read() - before


def test_bytes_read_do_not_grow_with_the_history(spark, tmp_path):
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")  # whose reads the file system doesn't count
    batch, read = _ids(spark, 10**9, 10**9 + 1).coalesce(1), []
    for name, size in (("short", 50_000), ("long", 800_000)):
        seen = SeenIds(spark, str(tmp_path / name), bucket=50_000)
        seen.add(_ids(spark, 0, size), 0)
        read.append(_bytes_read(spark, lambda: seen.unseen(batch, 1).collect()))
        everything = _bytes_read(spark, lambda: spark.read.parquet(str(tmp_path / name)).agg(F.max("message_id")).collect())
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    assert 0 < read[1] < 1.3 * read[0] and read[1] < everything / 100


def test_only_touched_buckets_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen_ids, "NAMED", 0)
    seen = SeenIds(spark, str(tmp_path / "seen"), bucket=100)
    seen.add(_ids(spark, 0, 5000), 0)
    looked_up = seen.unseen(_ids(spark, 0, 2), 1)
    assert seen.runs(1) == [(0, 0, 64)] and looked_up.count() == 0
    plan = looked_up._jdf.queryExecution().toString()
    named = re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ IN \(([\d,]+)\)", plan)
    assert len(named[1].split(",")) == 2


def test_runs_are_merged_and_hold_every_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen_ids, "MERGE", 2)
    seen = SeenIds(spark, str(tmp_path / "seen"), bucket=20)
    for batch in range(7):
        rows = _ids(spark, batch * 10, batch * 10 + 15).unionAll(spark.createDataFrame([(None,)], "message_id string"))
        for _ in range(2):  # the second time is a retry
            new = seen.unseen(rows, batch)
            assert new.where("message_id IS NOT NULL").count() == (15 if batch == 0 else 10) and new.count() in (11, 16)
        seen.add(rows, batch)
        seen.add(rows, batch)
    assert [r[:2] for r in seen.runs(7)] == [(6, 6), (4, 5), (0, 3)]
    assert len(seen.runs(6)) == 2 and seen.runs(0) == []
