"""Stored order tables and marts against SQL; loads, layouts and rewrites on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from sparkwright.plans import marts, retail
from sparkwright.sources.tables import read_feeds, read_table


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_touched_dates_only(spark, sf, tmp_path):
    path = str(tmp_path / "orders")
    orders = retail.canonical_orders(*read_feeds(spark, sf)).select(*retail.MERGED_COLUMNS)
    orders.write.partitionBy("event_date").parquet(path)
    before = _files(path)
    one = read_table(spark, sf, "order_changes").where("op = 'UPDATE' AND amount_usd IS NOT NULL").join(
        orders.select("source_order_id"), "source_order_id", "left_semi").limit(1)
    retail.merge_into_table(spark, path, one)
    kept = before & _files(path)
    dates = lambda files: {os.path.basename(os.path.dirname(f)) for f in files}
    assert len(dates(before - kept)) == 1 and dates(before) - dates(before - kept) == dates(kept)
    assert spark.read.parquet(path).count() == orders.count()


def test_brand_journey(spark):
    """Orders and links are made up: keys k1 and k2 are one person, k3 shops at one brand."""
    d = dt.date
    orders = spark.createDataFrame(
        [("k1", "brand_b", d(2024, 1, 5), 1), ("k1", "brand_b", d(2024, 1, 1), 2), ("k2", "brand_a", d(2024, 1, 1), 4),
         ("k2", "brand_c", d(2024, 1, 11), 8), ("k3", "brand_a", d(2024, 1, 1), 16), (None, "brand_c", d(2024, 1, 1), 32)],
        "customer_key string, brand_id string, event_date date, amount_usd int").withColumn("amount_usd", F.col("amount_usd").cast("decimal(38,2)"))
    links = spark.createDataFrame([("k1", "k1"), ("k2", "k1")], "customer_key string, person_key string")
    got = sorted((r.step, r.brand_id, r.previous_brand_id, r.days_since_previous, r.orders, int(r.spend_usd))
                 for r in marts.brand_journey(orders, links).collect())
    assert got == [(1, "brand_a", None, None, 1, 4), (2, "brand_b", "brand_a", 0, 2, 3), (3, "brand_c", "brand_b", 10, 1, 8)]


def test_journey_covers_the_flagged_persons(spark, sf):
    linked = retail.retail_customer_360_linked(spark, sf).where("cross_brand_flag")
    journey = marts.retail_cross_brand_journey(spark, sf)
    assert ({r[0] for r in journey.select("person_key").collect()} == {r[0] for r in linked.select("person_key").collect()})
