"""Near-duplicate groups against exact comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sparkwright.llm import near_duplicates as nd


def _expected(rows, percent=85, width=5):
    sets = {}
    for i, t in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[p:p + width]) for p in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def _found(spark, rows):
    out = nd.near_duplicates(spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, size int")).collect()
    assert len(out) == len(rows)
    return {r.id: (r["size"], r.component) for r in out}


def _corpus(rng, groups, copies):
    vocabulary, rows = [f"w{k}" for k in range(500)], []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 200))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words).title() if rng.random() < 0.2 else "\n".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_all_pairs(spark):
    rows = _corpus(random.Random(1), 40, 6)
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "one"), (n + 4, "ONE")]
    assert _found(spark, rows) == _expected(rows)


def test_crowded_groups_match_all_pairs(spark, monkeypatch):
    """Long posting lists are compared in blocks."""
    monkeypatch.setattr(nd, "SHORT_LIST", 8)
    monkeypatch.setattr(nd, "BLOCK_DOCS", 30)
    rows = _corpus(random.Random(2), 3, 110)
    assert _found(spark, rows) == _expected(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted([tuple(r) for r in nd.near_duplicates(rows).collect()], key=str) == [
        (1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]
    assert nd.near_duplicates(rows.where("false")).count() == 0


def test_pages_with_a_common_passage_are_hardly_compared_on_their_sets(spark, monkeypatch):
    """Made-up pages share a third of their words; none is a near duplicate of another."""
    def few(percent):
        def run(table):
            assert table.num_rows <= 40, f"{table.num_rows} documents of a block pair compared"
            return table.select(["id", "id"]).rename_columns(["a", "b"]).slice(0, 0)
        return run
    monkeypatch.setattr(nd, "_forest", few)
    passage = " ".join(f"w{i}" for i in range(100))
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit(passage + " "), F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda i: F.concat_ws("x", "id", i)), " ")).alias("text"))
    assert nd.near_duplicates(docs).where("id = component").count() == 1500
