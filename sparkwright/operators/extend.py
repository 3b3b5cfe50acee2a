"""Extension points: a mergeable user aggregate, SQL-defined functions, and model application.

Built-in column expressions remain the first choice; these cover logic that needs user code while
keeping Spark's partial-then-final aggregation shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "key string, n bigint, total double, mean double, m2 double, lo double, hi double"
STATS_SCHEMA = ("key string, n bigint, total double, mean double, variance double, stddev double, "
                "min_amount double, max_amount double")


def _partials(key: str, value: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for b in batches:
            b = b.dropna(subset=[value])
            for k, g in b.groupby(key, dropna=False):
                x = g[value].to_numpy(dtype=float)
                part = (len(x), float(x.sum()), float(x.mean()), float(((x - x.mean()) ** 2).sum()),
                        float(x.min()), float(x.max()))
                acc[k] = _merge(acc[k], part) if k in acc else part
        if acc:
            yield pd.DataFrame([(k, *v) for k, v in acc.items()],
                               columns=["key", "n", "total", "mean", "m2", "lo", "hi"])
    return run


def _merge(a, b):
    """Chan et al. parallel merge of (n, sum, mean, M2, min, max) accumulators."""
    n = a[0] + b[0]
    delta = b[2] - a[2]
    mean = a[2] + delta * b[0] / n
    m2 = a[3] + b[3] + delta * delta * a[0] * b[0] / n
    return (n, a[1] + b[1], mean, m2, min(a[4], b[4]), max(a[5], b[5]))


def _extract(pdf: pd.DataFrame) -> pd.DataFrame:
    acc = None
    for row in pdf.itertuples(index=False):
        part = (row.n, row.total, row.mean, row.m2, row.lo, row.hi)
        acc = part if acc is None else _merge(acc, part)
    n, total, mean, m2, lo, hi = acc
    var = m2 / n
    return pd.DataFrame([{"key": pdf["key"].iloc[0], "n": n, "total": total, "mean": round(mean, 4),
                          "variance": round(var, 4), "stddev": round(float(np.sqrt(var)), 4),
                          "min_amount": lo, "max_amount": hi}])


def combine_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, sum, mean, population variance and deviation, min, max per key with a user combiner.

    Create/add runs per partition (``mapInPandas`` emits one partial per key and partition); the
    partials are shuffled by key and merged (``applyInPandas``), so a hot key reaches the merge as
    one small row per partition, never as raw rows.
    """
    partial = (df.select(F.col(key).cast("string").alias(key), F.col(value).cast("double").alias(value))
               .mapInPandas(_partials(key, value), PARTIAL_SCHEMA))
    return partial.groupBy("key").applyInPandas(_extract, STATS_SCHEMA)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL function; Catalyst inlines its body, so it stays JVM-side and codegen'd."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
