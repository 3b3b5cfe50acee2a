"""The corpus pipeline on a test table and on small made-up rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf)
        assert after.columns == docs.columns
        docs = corpus_pipeline.stored(after, "stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert corpus_pipeline.encode(spark, docs, sf).where("size(ids) > 50").count() == counts[4]


def test_odd_and_empty_documents(spark):
    rng = random.Random(1)
    text = " ".join(f"word{rng.randrange(99)} and" for _ in range(80))
    rows = [(1, text, None, None), (2, text, "en", "a"), (2, text, "en", "a"), (None, text, "en", "a"), (3, None, "en", "a"), (4, "", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("copies", F.lit("clash"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
        docs = stage(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} <= {1, 2}


def test_repeated_rows_count_once(spark):
    """Two equal rows with one id, and another text under the same id."""
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (2, "a b"), (3, None), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()), key=str) == [(1, "a b"), (1, "c"), (3, None)]
