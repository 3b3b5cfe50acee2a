"""Hard negatives against scoring every row for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def _expected(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, a_label, a_vec in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a_vec, v)), i, label) for i, label, v in usable if i != a)
        for s, p, _ in [r for r in scored if r[2] == a_label][:5]:
            fit = [r for r in scored if r[2] != a_label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            found += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fit, 1)]
    return sorted(found)


def _check(spark, rows, every):
    df = spark.createDataFrame(rows, SCHEMA)
    found = hn.hard_negatives(df, F.col("vec_id") % every == 0)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, lambda i: i % every == 0)


@pytest.mark.parametrize("kind", ["random", "clusters", "copies"])
def test_equals_scoring_all_rows(spark, monkeypatch, kind):
    monkeypatch.setattr(hn, "TREE", 150)
    monkeypatch.setattr(hn, "LEAF", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6))
    if kind == "clusters":
        vectors = rng.normal(size=(12, 6))[rng.integers(0, 12, 900)] * 3 + vectors * 0.05
    if kind == "copies":
        vectors[:400] = vectors[0]
        vectors[400:500] = 0
    rows = [(i, int(label), [float(x) for x in v], "x") for i, (label, v) in enumerate(zip(rng.integers(0, 4, 900), vectors))]
    _check(spark, rows, 20)


def test_odd_rows_and_empty_table(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5], "a"), (10, 1, [1.0], None), (1, 2, [0.9, 0.5, 0.1], "b"), (2, 2, [nan, 1.0], "c"), (3, 2, [inf, 1.0], "c"),
            (4, 2, [None, 1.0], "d"), (5, None, [1.0, 1.0], "e"), (6, 2, None, "f"), (7, 3, [], "g"), (8, 2, [0.9, 0.5, 0.1], "b"), (20, 9, [1.0], "h")]
    _check(spark, rows, 10)
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []


def test_far_leaves_are_not_scored():
    """In clustered vectors, a tree scores only the leaves that can hold a wanted row."""
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(16, 8))[rng.integers(0, 16, 4000)] * 300 + rng.normal(size=(4000, 8)) * 3)
    tree = hn.CoverTree(np.arange(4000), np.zeros(4000), vectors, np.sqrt((vectors ** 2).sum(axis=1).max()))
    scored = []
    _, row, score = tree.search(vectors[:1], lambda rows, q: scored.append(len(rows)) or np.ones((len(rows), 1), bool), np.array([-np.inf]),
                                np.array([np.inf]), 5)
    assert sorted(score)[-5:] == sorted(vectors @ vectors[0])[-5:] and sum(scored) < 1500
