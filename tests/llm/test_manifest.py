"""Merkle manifest against a recursion over all leaves in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparkwright.llm.manifest import BLOCK, FAN, field_hash, merkle_manifest


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _siblings_and_root(nodes: list[str], at: int) -> tuple[list[str], str]:
    """Siblings of node ``at`` level by level, and the tree's root."""
    siblings = []
    while len(nodes) > 1:
        start = at // FAN * FAN
        siblings += [n for i, n in enumerate(nodes[start:start + FAN], start) if i != at]
        nodes, at = [_h(*nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)], at // FAN
    return siblings, nodes[0]


def _expected(leaves: dict) -> dict:
    """``leaves``: group -> sorted (id, leaf); returns id -> (leaf, subroot, root, proof)."""
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [_siblings_and_root([leaf for _, leaf in leaves[g]], 0)[1] for g in order]
    found = {}
    for k, g in enumerate(order):
        above, root = _siblings_and_root(subroots, k)
        for i, (key, leaf) in enumerate(leaves[g]):
            found[key] = leaf, subroots[k], root, "".join(_siblings_and_root([x for _, x in leaves[g]], i)[0] + above)
    return found


def _check(spark, rows):
    """rows: (doc_id, lang, text, received_text)."""
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, received string").withColumn("leaf", F.lit(1))
    leaf = lambda i, lang, text: _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))
    groups = {}
    for i, lang, text, _ in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(lang, []).append((i, leaf(i, lang, text)))
    found = merkle_manifest(docs, field_hash("doc_id", "lang", "text"), field_hash("doc_id", "lang", "received")).collect()
    expected = _expected(groups)
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    changed = {i for i, _, text, received in rows if text != received}
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof) == expected[r.id]
        assert r.verified == (r.id not in changed) == (r.folded_root == r.root)


@pytest.mark.parametrize("size", [1, FAN, FAN + 1, BLOCK, BLOCK + 1, 3 * BLOCK + 77])
def test_manifest_equals_recursion_over_all_leaves(spark, size):
    rng = random.Random(size)
    rows = [(i, "en", f"text {i}", f"text {i}" if rng.random() < 0.7 else "changed") for i in rng.sample(range(9 * size), size)]
    odd = [(-1, None, None, None), (-2, "", "", ""), (-3, "é", "ü" * 5000, "ü" * 5000), (-4, "z", None, ""), (-5, "é", "A", "a")]
    _check(spark, rows + odd)


def test_many_groups_are_folded_by_blocks_too(spark):
    _check(spark, [(i, f"g{i % (BLOCK + 9)}", str(i), str(i)) for i in range(BLOCK + 40)])


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id bigint, lang string, text string"
    twice = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "b")], schema)
    found = merkle_manifest(twice, field_hash("doc_id", "text")).collect()
    b, a = _h("-", "1:b"), _h("1:1", "1:a")
    assert len(found) == 3 and {r.root for r in found} == {_h(b, a, a)} and all(r.verified for r in found)
    assert merkle_manifest(twice.limit(0), field_hash("doc_id", "text")).collect() == []
