"""Distinct customers and amount quantiles over any date range, from stored daily sketches that merge.

A day's summary holds the exact order count, an HLL sketch of the customers and a KLL sketch of the amounts: a few
kilobytes, however many orders the day had. Ranges merge summaries and never read orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.retail import canonical_orders
from sparkwright.session import work_dir
from sparkwright.sources.tables import read_feeds

HLL_BITS = 14  # 2^14 registers: a standard error of 0.8 %
KLL_SIZE = 400  # a rank error of about 0.7 %
SUMMARY = "brand_id string, orders bigint, customers binary, amounts binary, event_date date"


def write_day_summaries(orders: DataFrame, path: str) -> None:
    """Write the summaries of the days that ``orders`` holds; other days under ``path`` stay as they are.

    After late orders, pass all orders of their days again.
    """
    days = orders.groupBy("brand_id", "event_date").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_key", HLL_BITS).alias("customers"),
        F.kll_sketch_agg_double(F.col("amount_usd").cast("double"), KLL_SIZE).alias("amounts"))
    days.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("event_date").parquet(path)


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    both = summaries.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers"),
                                        F.kll_merge_agg_double("amounts").alias("amounts"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("amounts", F.lit(q))
    return both.select(*keys, "orders", F.hll_sketch_estimate("customers").alias("customers"), quantile(0.5).alias("median_usd"), quantile(0.95).alias("p95_usd"))


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders, distinct customers, median and 95th percentile per brand from ``first`` to ``last``."""
    return _merged(summaries.where(F.col("event_date").between(F.lit(first), F.lit(last))), "brand_id")


def trailing_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same per brand for the ``days`` up to each day on which the brand has an order."""
    ends = F.sequence("event_date", F.date_add("event_date", days - 1))
    active = summaries.select("brand_id", F.col("event_date").alias("day"))
    return _merged(summaries.withColumn("day", F.explode(ends)).join(active, ["brand_id", "day"], "left_semi"), "brand_id", "day")


def brand_trailing_reach(spark: SparkSession, src: str) -> DataFrame:
    """Customers reached and typical order amounts per brand over the 28 days up to each day."""
    path = work_dir(spark, "day-summaries")
    write_day_summaries(canonical_orders(*read_feeds(spark, src)), path)
    return trailing_reach(spark.read.schema(SUMMARY).parquet(path))
