"""Retail pipeline: canonical orders and marts against reference SQL, plus the sample goldens."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.core import discounted
from sparkwright.plans import retail
from sparkwright.sources.tables import BRAND_A_SCHEMA, BRAND_B_SCHEMA, BRAND_C_SCHEMA
from tests.oracle import assert_matches

CASES = [
    (retail.retail_canonical_orders, retail.CANONICAL_ORDERS_SQL, ()),
    (retail.retail_customer_360, retail.CUSTOMER_360_SQL, ("_mart_refreshed_ts",)),
    (retail.retail_canonical_customers, retail.CANONICAL_CUSTOMERS_SQL, ("updated_ts",)),
    (retail.retail_canonical_products, retail.CANONICAL_PRODUCTS_SQL, ()),
    (retail.retail_brand_revenue, retail.BRAND_REVENUE_SQL, ()),
    (retail.retail_spend_bands, retail.SPEND_BANDS_SQL, ()),
    (retail.retail_weekly_sales, retail.WEEKLY_SALES_SQL, ()),
    (retail.retail_rfm, retail.RFM_SQL, ()),
    (retail.retail_category_affinity, retail.CATEGORY_AFFINITY_SQL, ()),
    (retail.retail_change_apply, retail.CHANGE_APPLY_SQL, ()),
    (retail.retail_orders_as_of, retail.ORDERS_AS_OF_SQL, ()),
    (retail.retail_deleted_order_restore, retail.DELETED_ORDER_RESTORE_SQL, ()),
    (retail.retail_order_merge, retail.ORDER_MERGE_SQL, ()),
    (retail.retail_feed_reconcile, retail.FEED_RECONCILE_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf, job, sql, drop):
    assert_matches(job(spark, sf), sf, sql, drop)


@pytest.mark.parametrize("job,sql,drop", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_tables(spark, odd, job, sql, drop):
    assert_matches(job(spark, odd), odd, sql, drop)


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sample_feeds(spark):
    """The nine sample orders of the three brands, with known totals; invented customers and amounts."""
    a = spark.createDataFrame([
        ("A-2024-001001", 101, "SKU-A-1", "STR-A-01", _ts("2024-03-15 10:00:00"), Decimal("89.99"), 0.10, "PHYSICAL", _ts("2024-03-15 11:00:00"), "f1"),
        ("A-2024-001002", 202, "SKU-A-2", "STR-A-01", _ts("2024-03-15 12:00:00"), Decimal("149.50"), 0.0, "PHYSICAL", _ts("2024-03-15 13:00:00"), "f1"),
        ("A-2024-001003", 101, "SKU-A-3", None, _ts("2024-03-16 09:00:00"), Decimal("55.00"), 0.15, "DIGITAL", _ts("2024-03-16 10:00:00"), "f2"),
    ], BRAND_A_SCHEMA)
    b = spark.createDataFrame([
        ("0000183940", "3f2504e0", "MAT-B-1", "LOC-1", dt.date(2024, 3, 15), Decimal("110"), Decimal("97.89"), "USD", dt.date(2024, 3, 15), "b1"),
        ("0000183941", "a1b2c3d4", "MAT-B-2", "LOC-1", dt.date(2024, 3, 15), Decimal("250"), Decimal("221.61"), "USD", dt.date(2024, 3, 15), "b1"),
        ("0000183942", "3f2504e0", "MAT-B-3", "LOC-2", dt.date(2024, 3, 16), Decimal("35"), Decimal("31.14"), "USD", dt.date(2024, 3, 16), "b2"),
    ], BRAND_B_SCHEMA)
    c = spark.createDataFrame([
        ("5678901234", "LYL_888", "V1", "SHOP-C-US", _ts("2024-03-15 08:00:00"), Decimal("79.99"), "USD", "paid", _ts("2024-03-15 08:00:01"), "t", None),
        ("5678901235", None, "V2", "SHOP-C-UK", _ts("2024-03-15 09:00:00"), Decimal("55.00"), "GBP", "paid", _ts("2024-03-15 09:00:01"), "t", None),
        ("5678901236", "LYL_888", "V3", "SHOP-C-US", _ts("2024-03-16 08:00:00"), Decimal("120.00"), "USD", "paid", _ts("2024-03-16 08:00:01"), "t", None),
    ], BRAND_C_SCHEMA)
    return a, b, c


def test_golden_amounts(sample_feeds):
    rows = {r.source_order_id: r.amount_usd for r in retail.canonical_orders(*sample_feeds).collect()}
    assert rows["A-2024-001001"] == Decimal("80.99")
    assert rows["A-2024-001003"] == Decimal("46.75")
    assert rows["5678901235"] == Decimal("69.85")
    assert len(rows) == 9


def test_golden_customer_360(sample_feeds):
    mart = retail.customer_360(retail.canonical_orders(*sample_feeds))
    got = {(r.brand_id, r.customer_key): (r.total_orders, r.total_spend_usd, r.cross_brand_flag)
           for r in mart.collect()}
    assert len(got) == 5
    key = lambda b, x: __import__("hashlib").sha256(f"{b}|{x}".encode()).hexdigest()
    assert got[("brand_a", key("brand_a", "101"))] == (2, Decimal("127.74"), False)
    assert got[("brand_a", key("brand_a", "202"))] == (1, Decimal("149.50"), False)
    assert got[("brand_b", key("brand_b", "3f2504e0"))] == (2, Decimal("129.03"), False)
    assert got[("brand_b", key("brand_b", "a1b2c3d4"))] == (1, Decimal("221.61"), False)
    assert got[("brand_c", key("brand_c", "LYL_888"))] == (2, Decimal("199.99"), False)


def test_linked_flags_only_the_linked_pair(spark, sample_feeds):
    import hashlib
    key = lambda b, x: hashlib.sha256(f"{b}|{x}".encode()).hexdigest()
    a101, c888 = key("brand_a", "101"), key("brand_c", "LYL_888")
    links = spark.createDataFrame([(a101, min(a101, c888)), (c888, min(a101, c888))], "customer_key string, person_key string")
    mart = retail.customer_360_linked(retail.canonical_orders(*sample_feeds), links)
    flags = {r.customer_key: r.cross_brand_flag for r in mart.collect()}
    assert {k for k, v in flags.items() if v} == {a101, c888}


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.range(1).select(discounted(F.lit("10.05").cast("decimal(38,9)"), F.lit(0.5)).alias("x"),
                               discounted(F.lit("-10.05").cast("decimal(38,9)"), F.lit(0.5)).alias("y"))
    r = df.first()
    assert r.x == Decimal("5.03") and r.y == Decimal("-5.03")


def test_merge_twice_equals_once(spark, sf):
    from sparkwright.sources.tables import read_feeds, read_table
    orders = retail.canonical_orders(*read_feeds(spark, sf))
    changes = read_table(spark, sf, "order_changes")
    once = retail.merge_changes(orders, changes, on_conflict="latest")
    twice = retail.merge_changes(once, changes, on_conflict="latest")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_change_apply_idempotent(spark, sf):
    from sparkwright.sources.tables import read_table
    changes = read_table(spark, sf, "order_changes")
    doubled = changes.unionByName(changes.withColumn("change_id", F.col("change_id") + 10**9))
    a = retail.apply_changes(changes)
    b = retail.apply_changes(doubled)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merge_rejects_conflicting_source(spark, sample_feeds):
    """Two different rows for one key and sequence (made up for the test) are refused."""
    changes = spark.createDataFrame([
        (1, "brand_a", "A-2024-001001", "UPDATE", 2, _ts("2024-03-20 00:00:00"), Decimal("10.00"), "shipped", "x"),
        (2, "brand_a", "A-2024-001001", "UPDATE", 2, _ts("2024-03-21 00:00:00"), Decimal("12.00"), "shipped", "x"),
    ], "change_id bigint, brand_id string, source_order_id string, op string, change_seq bigint, "
       "changed_ts timestamp, amount_usd decimal(38,9), order_status string, changed_by string")
    with pytest.raises(ValueError):
        retail.merge_changes(retail.canonical_orders(*sample_feeds), changes)
    merged = retail.merge_changes(retail.canonical_orders(*sample_feeds), changes, on_conflict="latest")
    row = merged.where("source_order_id = 'A-2024-001001'").first()
    assert row.amount_usd == Decimal("12.00")


def test_batch_job_writes_all_tables_and_reruns(spark, sf, tmp_path):
    wh = str(tmp_path / "warehouse")
    paths = retail.run_retail_batch(spark, sf, wh)
    first = {k: spark.read.parquet(v).count() for k, v in paths.items()}
    paths = retail.run_retail_batch(spark, sf, wh)
    again = {k: spark.read.parquet(v).count() for k, v in paths.items()}
    assert first == again and first["customer_360"] > 0
    assert first["canonical_orders"] == retail.retail_canonical_orders(spark, sf).count()
    assert "event_date=" in " ".join(__import__("os").listdir(paths["canonical_orders"]))
