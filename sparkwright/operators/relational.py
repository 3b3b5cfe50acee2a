"""Relational building blocks: latest-version dedup, top-k per key, co-group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (e.g. latest load time first).

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the shuffle, so
    re-delivered copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key under ``order`` with their 1-based rank (ties broken by order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of a total order with rank 1..k.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject (a per-partition top-k then a merge of
    k rows per partition), so no full sort or single-partition window over the input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def dense_numbers(df: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """Distinct non-null values of ``key``, each with a ``number`` from 0 without gaps.

    Values are numbered inside hash buckets, and the buckets are laid one after the other, so no
    task sorts them all. The same values always get the same numbers.
    """
    values = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row per bucket
    starts = values.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return values.withColumn("_place", place).join(starts, "_bucket").select(key, (F.col("_start") + F.col("_place")).alias("number"))


def cogroup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two pre-aggregated sides on a null-safe key (one row per key)."""
    return (left.alias("l").join(right.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
            .withColumn("_key", F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}"))))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work (regex scans, JSON parsing) at least one partition per core.

    Small inputs arrive as one file and one row group, hence one task; only then are rows
    redistributed. Large inputs already have many splits and pass through without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
