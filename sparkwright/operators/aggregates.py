"""Aggregates for skewed keys: salted two-phase sums and hot-key splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_group_sum(df: DataFrame, key: str, salt_from: str, salts: int, count_as: str,
                     sum_col: str, sum_as: str) -> DataFrame:
    """Row count and sum per ``key`` in two phases.

    Phase one groups by (key, salt) where the salt is a hash of another column modulo ``salts``,
    so one dominant key is spread over ``salts`` reducers; phase two adds the partial results per
    key. NULL keys form one group, as in a plain ``groupBy``. The result equals the one-phase
    aggregate for any number of salts.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts))
    part = (df.groupBy(F.col(key), salt.alias("_salt"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(sum_col).alias("_s")))
    return part.groupBy(key).agg(F.sum("_n").cast("bigint").alias(count_as), F.sum("_s").alias(sum_as))


def frequent_keys(df: DataFrame, key: str, share: float = 0.05) -> DataFrame:
    """Keys that hold at least ``share`` of the rows, from one pass with a frequency sketch.

    It misses none and may add a few rarer ones, at most 1 / ``share`` in all.
    """
    return df.stat.freqItems([key], share).select(F.explode(f"{key}_freqItems").alias(key))


def hot_key_split_sum(df: DataFrame, key: str, hot_keys: DataFrame, count_as: str, sum_col: str,
                      sum_as: str, salt_from: str, salts: int = 32) -> DataFrame:
    """Aggregate listed hot keys (salted) apart from the rest (plain), then union.

    ``hot_keys`` holds one column ``key``, usually a short list such as ``frequent_keys`` gives.
    """
    hk = hot_keys.select(key).distinct()
    hot = df.join(hk, df[key].eqNullSafe(hk[key]), "left_semi")
    cold = df.join(hk, df[key].eqNullSafe(hk[key]), "left_anti")
    hot_agg = salted_group_sum(hot, key, salt_from, salts, count_as, sum_col, sum_as)
    cold_agg = cold.groupBy(key).agg(F.count(F.lit(1)).alias(count_as), F.sum(sum_col).alias(sum_as))
    return hot_agg.unionByName(cold_agg)
