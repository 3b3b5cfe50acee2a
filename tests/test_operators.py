"""Table operations, range buckets, catalog writes, CSV reads and positional windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sparkwright.operators.relational import dense_numbers
from sparkwright.operators.windows import first_last_nth


def test_first_last_nth(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 1, "p")], "k string, t int, v string")
    got = {r.k: (r.first_v, r.last_v, r.nth_v) for r in first_last_nth(df, ["k"], [F.col("t")], "v").collect()}
    assert got == {"a": ("x", "z", "y"), "b": ("p", "p", None)}


def test_dense_numbers(spark):
    rows = spark.range(0, 5000, 7).selectExpr("id * 1000000007 AS k").union(spark.sql("SELECT CAST(NULL AS BIGINT)")).union(spark.sql("SELECT 0L"))
    found = dense_numbers(rows, "k", buckets=16).collect()
    assert sorted(r.number for r in found) == list(range(715)) and len({r.k for r in found}) == 715


def test_digests_are_packed_for_a_shuffle(spark):
    """A digest takes half its length; every other text comes back too, even one that looks like bytes."""
    import hashlib

    from sparkwright.functions.core import packed, unpacked
    digest = hashlib.sha256(b"x").hexdigest()
    texts = [digest, digest.upper(), "ab", "", "\x01z", "é" * 64, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed(F.col("t")).alias("p")).select("t", F.length("p").alias("n"), unpacked(F.col("p")).alias("back"))
    found = rows.collect()
    assert [r.back for r in found] == [r.t for r in found] == texts
    assert found[0].n == 33
