"""Exact duplicates, repeated lines and source mixing on test tables and on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparkwright.llm import exact_duplicates as module
from sparkwright.llm.exact_duplicates import EXACT_DUPLICATES_SQL, document_exact_duplicates, exact_duplicates
from sparkwright.llm.mixing import document_source_mix, mix_sources, source_targets, weights_by_rank
from sparkwright.llm.repeated_lines import REPEATED_LINES_SQL, document_repeated_lines, repeated_lines
from tests.oracle import assert_matches


def test_exact_duplicates_match_sql(spark, sf):
    assert_matches(document_exact_duplicates(spark, sf), sf, EXACT_DUPLICATES_SQL)


def test_repeated_lines_match_sql(spark, sf):
    assert_matches(document_repeated_lines(spark, sf), sf, REPEATED_LINES_SQL)


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, None), (4, ""), (5, "a "), (None, "z"), (6, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string")
    found = {(r.id, r.keep_id, r.copies, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {(1, 1, 4, True), (2, 1, 4, False), (None, 1, 4, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True),
                     (None, None, 1, True), (6, 6, 1, True)}
    folded = exact_duplicates(docs, keep="largest", normalised=F.trim("text")).where("id = 1").first()
    assert (folded.keep_id, folded.copies) == (5, 5)
    assert exact_duplicates(docs.where("false")).count() == 0


def test_copies_meet_as_neighbours_unless_very_many(spark, monkeypatch):
    """Fewer copies than a run holds are found by the sort alone; more are dealt to runs and merged."""
    rows = [(i, f"text {i % 10}" if i % 3 else "everywhere") for i in range(300)] + [(None, "everywhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    expected = sorted((i is None, i, max(j for j in groups[t] if j is not None), len(groups[t])) for i, t in rows if i is not None)
    for run in (1000, 40, 7):
        monkeypatch.setattr(module, "RUN", run)
        found = exact_duplicates(docs, keep="largest")
        assert sorted((r.id is None, r.id, r.keep_id, r.copies) for r in found.where("id is not null").collect()) == expected
        assert found.where("id is null").first().copies == 101


def test_repeated_lines_of_odd_rows(spark):
    rows = [(5, "A long line here\nshort\n\ta LONG line here \nown line of five"), (3, "a long line here\na long line here\nshort"),
            (7, None), (8, ""), (9, "a long line here"), (None, "a long line here"), (9, "a long line here"), (10, "x\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("clash"))
    found = sorted([tuple(r) for r in repeated_lines(docs).collect()], key=str)
    assert found == sorted([(5, 4, 2, "short\nown line of five"), (3, 3, 0, rows[1][1]), (7, 1, 0, ""), (8, 1, 0, ""), (9, 1, 1, ""),
                            (None, 1, 0, "a long line here"), (9, 1, 1, ""), (10, 3, 0, "x\n\n")], key=str)
    assert repeated_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize("epochs", [1.0, 1.5, 3.0])
def test_targets_fill_up_to_the_caps(spark, epochs):
    rng = random.Random(4)
    rows = [(f"s{k}", float(rng.choice([5, 2, 1])), rng.randrange(1, 10_000)) for k in range(25)] + [("none", 0.0, 50)]
    found = source_targets(spark.createDataFrame(rows, "source string, weight double, source_size long"), 1.0, epochs).collect()
    total = sum(r[2] for r in rows)
    reachable = sum(epochs * r[2] for r in rows if r[1])
    assert sum(r.target for r in found) == pytest.approx(min(total, reachable))
    levels = {round(r.target / r.weight, 6) for r in found if r.weight and r.target < epochs * r.source_size * (1 - 1e-9)}
    assert len(levels) <= 1 and all(r.target <= epochs * r.source_size for r in found)
    assert all(r.target / r.weight <= max(levels) + 1e-6 for r in found if r.weight and levels)


def test_mix_meets_its_targets_and_repeats(spark, sf):
    rows = document_source_mix(spark, sf).collect()
    assert sorted(rows) == sorted(document_source_mix(spark, sf).collect())
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        s = by.setdefault((r.target, r.source_size), [0, 0])
        s[0] += r.taken
        s[1] = max(s[1], r["size"])
    assert all(abs(taken - target) <= largest for (target, _), (taken, largest) in by.items())


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", None), (2, None, "x"), (3, "", "x"), (4, "a b", "x"), (None, "a", "y"), (4, "a b", "x"), (5, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("weight", F.lit("clash"))
    weights = weights_by_rank(docs, "source", (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"empty": 5, "x": 2, "y": 1, None: 5}
    found = mix_sources(docs, weights).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    assert mix_sources(docs.where("false"), weights).count() == 0


def test_taken_words_come_near_the_target(spark):
    """A long document in the way of the draw leaves no gap, and repeated rows are counted each."""
    rows = [(i, "a" if i % 3 else None, "w " * (4000 if i % 50 == 7 else 1 + i * 37 % 90)) for i in range(600)] + [(5, "a", "w w w")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), (None, 2.0)], "source string, weight double")
    for seed in (1, 2, 3):
        taken = mix_sources(docs, weights, seed=seed).groupBy("source").agg(
            F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
        assert len(taken) == 2 and all(0 <= r.target - r.taken <= 0.01 * r.target for r in taken), taken


def test_one_very_long_document_leaves_no_gap(spark):
    """Whatever its place in the draw, the many short documents behind it still fill the target."""
    rows = [(i, "a", "w " * (10_000 if i == 0 else 10)) for i in range(3001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    for seed in (2, 3):
        mixed = mix_sources(docs, weights, share=0.5, seed=seed)
        taken = mixed.agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).first()
        assert 0 <= taken.target - taken.taken < 10, (seed, taken)
