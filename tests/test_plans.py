"""Plan properties: pruned and pushed-down scans, no Python in expression-only jobs, partial
top-k before shuffles, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from sparkwright.plans import privacy, retail, site, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [retail.retail_customer_360, stores.store_revenue_rollup_job,
                                 site.site_sessionize, privacy.pii_inspect_notes, privacy.pii_mask_contacts])
def test_expression_only_jobs_run_no_python(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_reads_only_needed_columns(spark, sf):
    import re
    df = retail.retail_customer_360(spark, sf)
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(df))
    assert len(schemas) == 3
    for unused in ("product_id", "store_id", "_source_file", "sku", "line_items", "fulfillment_status"):
        assert all(unused not in s for s in schemas), unused
    assert "WindowGroupLimit" in _plan(df)


def test_distinct_customers_have_no_sketch_each(spark, sf):
    plan = _plan(stores.approx_distinct_customers_job(spark, sf))
    per_customer = [line for line in plan.splitlines() if "Aggregate(keys=" in line and "customer_key" in line.split("functions=")[0]]
    assert per_customer and not any("approx_count_distinct" in line for line in per_customer)


def test_filters_reach_the_scan(spark, sf):
    df = stores.orders_above_store_average_job(spark, sf)
    assert "PushedFilters: [IsNotNull(store_id)" in _plan(df)


def test_results_independent_of_partition_count(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, retail.retail_customer_360(spark, sf).drop("_mart_refreshed_ts").collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = sorted(map(tuple, retail.retail_customer_360(spark, sf).drop("_mart_refreshed_ts").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_valid_plus_dead_letters_equal_distinct_messages(spark, data_root):
    from sparkwright.plans import streams
    tiny = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{tiny}/pos_messages.parquet").select("message_id").distinct().count()
    assert streams.pos_stream_orders(spark, tiny).count() + streams.pos_stream_dead_letters(spark, tiny).count() == n
