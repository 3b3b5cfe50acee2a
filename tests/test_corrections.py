"""The revenue summary that follows the change log, and the comparison of table copies. Small tables are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from sparkwright.plans import retail
from sparkwright.plans.retail import MERGED_COLUMNS, canonical_orders

CHANGES = "change_id bigint, brand_id string, source_order_id string, op string, change_seq bigint, changed_ts timestamp, amount_usd decimal(38,2)"


def test_deleted_orders_go_in_the_join_that_merges_amounts(spark):
    """The orders and the changes are made up."""
    orders = [(f"k{i}", "c", "brand_a", None, i, f"s{i}") for i in range(3)]
    target = spark.createDataFrame(orders, "order_key string, customer_key string, brand_id string, event_date date, amount_usd int, source_order_id string")
    amounts = spark.createDataFrame([("k1", "brand_a", "s1", 10), ("k8", "brand_a", "s8", 80), ("k9", "brand_a", "s9", 90)],
                                    "order_key string, s_brand string, s_source string, s_amount int")
    deleted = spark.createDataFrame([("k2",), ("k9",), ("k7",)], "order_key string")
    found = retail.upsert_amounts(target, amounts, deleted)
    assert sorted((r.order_key, int(r.amount_usd)) for r in found.collect()) == [("k0", 0), ("k1", 10), ("k8", 80)]
