"""Store, order-amount, job-log and site-event queries against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import logs, site, stores
from tests.oracle import assert_matches

CASES = [
    (stores.store_revenue_rollup_job, stores.REVENUE_ROLLUP_SQL),
    (stores.top_products_per_store_job, stores.TOP_PRODUCTS_PER_STORE_SQL),
    (stores.store_rank_quartiles_job, stores.STORE_RANK_QUARTILES_SQL),
    (stores.store_moving_average_job, stores.STORE_MOVING_AVERAGE_SQL),
    (stores.customer_first_last_order_job, stores.CUSTOMER_FIRST_LAST_ORDER_SQL),
    (stores.customer_order_totals_job, stores.CUSTOMER_ORDER_TOTALS_SQL),
    (stores.orders_above_store_average_job, stores.ORDERS_ABOVE_STORE_AVERAGE_SQL),
    (stores.order_amount_stats_job, stores.ORDER_AMOUNT_STATS_SQL),
    (stores.order_amount_median_job, stores.ORDER_AMOUNT_MEDIAN_SQL),
    (stores.regional_sales_report_job, stores.REGIONAL_SALES_REPORT_SQL),
    (stores.orders_unknown_products_job, stores.ORDERS_UNKNOWN_PRODUCTS_SQL),
    (stores.customers_with_contact_job, stores.CUSTOMERS_WITH_CONTACT_SQL),
    (stores.order_product_enrich_job, stores.ORDER_PRODUCT_ENRICH_SQL),
    (stores.customer_cogroup_job, stores.CUSTOMER_COGROUP_SQL),
    (stores.order_line_items_unnest_job, stores.ORDER_LINE_ITEMS_UNNEST_SQL),
    (stores.order_line_items_nest_job, stores.ORDER_LINE_ITEMS_NEST_SQL),
    (logs.log_raw_layer_readers, logs.RAW_LAYER_READERS_SQL),
    (logs.log_cost_by_user, logs.COST_BY_USER_SQL),
    (site.site_product_funnel, site.SITE_PRODUCT_FUNNEL_SQL),
    (logs.log_top_jobs, logs.TOP_JOBS_SQL),
    (logs.log_expensive_scans, logs.EXPENSIVE_SCANS_SQL),
    (logs.log_hourly_usage, logs.HOURLY_USAGE_SQL),
    (logs.log_table_access_audit, logs.TABLE_ACCESS_AUDIT_SQL),
    (site.site_event_dedup, site.SITE_EVENT_DEDUP_SQL),
    (site.site_sessionize, site.SITE_SESSIONIZE_SQL),
    (site.site_funnel_pivot, site.SITE_FUNNEL_PIVOT_SQL),
    (site.site_hot_user_counts, site.SITE_HOT_USER_COUNTS_SQL),
    (site.top_search_pages, site.TOP_SEARCH_PAGES_SQL),
    (site.site_daily_revenue, site.SITE_DAILY_REVENUE_SQL),
    (site.site_daily_summary, site.SITE_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_quantiles_within_rank_error(spark, sf):
    from sparkwright.plans.retail import canonical_orders
    from sparkwright.sources.tables import read_feeds
    orders = canonical_orders(*read_feeds(spark, sf))
    got = {r.brand_id: r.q for r in stores.amount_quantiles(orders).collect()}
    for brand, q in got.items():
        vals = sorted(float(r.a) for r in orders.where(F.col("brand_id") == brand).select(F.col("amount_usd").alias("a")).collect())
        n = len(vals)
        assert q[0] == vals[0] and q[10] == vals[-1] and len(q) == 11
        assert all(x <= y for x, y in zip(q, q[1:]))
        for i in range(1, 10):
            lo = vals.index(q[i])
            hi = n - 1 - vals[::-1].index(q[i])
            target = i * n / 10
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, (brand, i)


def test_approx_distinct_within_error(spark, sf):
    from sparkwright.plans.retail import canonical_orders
    from sparkwright.sources.tables import read_feeds
    rows = stores.approx_distinct_customers(canonical_orders(*read_feeds(spark, sf))).collect()
    errs = [abs(r.approx_customers - r.exact_customers) / r.exact_customers for r in rows]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_unnest_outer_keeps_empty_orders(spark):
    """Three made-up web orders, one with NULL items and one with an empty list."""
    c = spark.createDataFrame(
        [("T1", [("V1", 2, 15.99), ("V2", 1, 29.99), ("V3", 3, 9.99)]), ("T2", None), ("T3", [])],
        "transaction_id string, line_items array<struct<variant_id:string,quantity:bigint,unit_price:double>>")
    inner = stores.line_items_unnest(c).collect()
    assert [r.line_total for r in inner] == [31.98, 29.99, 29.97]
    outer = stores.line_items_unnest(c, outer=True).collect()
    assert len(outer) == 5
    assert {r.transaction_id for r in outer if r.pos is None} == {"T2", "T3"}


def test_salted_equals_plain(spark, sf):
    from sparkwright.operators.aggregates import salted_group_sum
    ev = spark.read.parquet(f"{sf}/site_events.parquet")
    plain = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("amount"), 6).alias("s"))
    for salts in (1, 3, 64):
        s = salted_group_sum(ev, "user_id", "event_id", salts, "n", "amount", "s").withColumn("s", F.round("s", 6))
        assert s.exceptAll(plain).isEmpty() and plain.exceptAll(s).isEmpty()


def test_sessions_do_not_depend_on_chunk(spark, sf):
    from sparkwright.operators.windows import sessionize
    ev = spark.read.parquet(f"{sf}/site_events.parquet").where("user_id is not null").dropDuplicates(["event_id"])
    a = sessionize(ev, "user_id", "event_ts", "event_id", 1800, chunk="hour").select("event_id", "session_no")
    b = sessionize(ev, "user_id", "event_ts", "event_id", 1800, chunk="month").select("event_id", "session_no")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_top_pages_parameters(spark, sf):
    ev = spark.read.parquet(f"{sf}/site_events.parquet")
    pages = [r.page for r in ev.select("page").distinct().limit(3).collect()]
    got = site.top_pages(spark, ev, pages=pages, min_views=2).collect()
    assert {r.page for r in got} <= set(pages)
    assert all(r.views >= 2 for r in got)


def test_daily_jobs_write_their_outputs(spark, sf, tmp_path):
    import datetime as dt
    out = str(tmp_path / "daily")
    stored = site.run_daily_revenue(spark, f"{sf}/site_events.parquet", out)
    assert stored.count() == site.site_daily_revenue(spark, sf).count()
    assert spark.read.parquet(f"{out}/summary_copy").count() == stored.count()
    path = str(tmp_path / "summary")
    a = site.run_daily_summary(spark, f"{sf}/site_events.parquet", path, dt.date(2024, 3, 14)).count()
    b = site.run_daily_summary(spark, f"{sf}/site_events.parquet", path, dt.date(2024, 3, 15)).count()
    again = site.run_daily_summary(spark, f"{sf}/site_events.parquet", path, dt.date(2024, 3, 15)).count()
    assert b == again and spark.read.parquet(path).count() == a + b
