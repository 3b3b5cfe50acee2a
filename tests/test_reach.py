"""Merged daily sketches against exact counts and ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkwright.plans import reach
from sparkwright.plans.retail import canonical_orders
from sparkwright.sources.tables import read_feeds


def _check(row, orders):
    """Orders are exact, customers within 5 % or 1, quantiles within 3 % of their rank."""
    customers, amounts = {o.customer_key for o in orders} - {None}, [float(o.amount_usd) for o in orders]
    assert row.orders == len(orders) and abs(row.customers - len(customers)) <= max(1, 0.05 * len(customers))
    for q, value in ((0.5, row.median_usd), (0.95, row.p95_usd)):
        assert sum(a < value for a in amounts) <= (q + 0.03) * len(amounts) and sum(a <= value for a in amounts) >= (q - 0.03) * len(amounts)


def test_trailing_and_other_ranges(spark, sf, tmp_path):
    orders = canonical_orders(*read_feeds(spark, sf)).select("brand_id", "event_date", "customer_key", "amount_usd").cache()
    rows, days = orders.collect(), dt.timedelta(days=27)
    found = reach.brand_trailing_reach(spark, sf).collect()
    assert {(r.brand_id, r.day) for r in found} == {(o.brand_id, o.event_date) for o in rows} and len(found) == len({(r.brand_id, r.day) for r in found})
    for r in found:
        _check(r, [o for o in rows if o.brand_id == r.brand_id and r.day - days <= o.event_date <= r.day])

    # Two late orders change the summary of their own day only.
    path, day = str(tmp_path / "days"), dt.date(2024, 2, 10)
    reach.write_day_summaries(orders, path)
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.glob("days/event_date=*/*.parquet")}
    before = files()
    late = orders.unionByName(orders.where(F.col("event_date") == F.lit(day)).limit(2).withColumn("customer_key", F.uuid()))
    reach.write_day_summaries(late.where(F.col("event_date") == F.lit(day)), path)
    assert {f.parent.name for f in before.items() ^ files().items() for f in f[:1]} == {f"event_date={day}"}
    first, last = dt.date(2024, 2, 1), dt.date(2024, 3, 20)
    for r in reach.reach_between(spark.read.schema(reach.SUMMARY).parquet(path), first, last).collect():
        expected = [o for o in rows if o.brand_id == r.brand_id and first <= o.event_date <= last]
        assert 0 <= r.orders - len(expected) <= 2
