"""Connected components against plain union-find on small link tables."""

from __future__ import annotations

import random

from sparkwright.operators.graph import connected_components


def _expected(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def _run(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found


def test_chain_of_200_links_settles(spark):
    order = list(range(201))
    random.Random(5).shuffle(order)
    assert set(_run(spark, list(zip(order, order[1:]))).values()) == {0}


def test_random_links_stars_loops_and_nulls(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(1000, x) for x in range(1001, 1040)]
    want = _expected([p for p in pairs if p[0] != p[1]])
    assert _run(spark, pairs + [(7, 7), (None, 5), (2, None)]) == want


def test_no_links(spark):
    assert _run(spark, []) == {}
