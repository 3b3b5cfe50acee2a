"""Added jobs: combiner equals the built-in statistics, SQL function against DuckDB, inventory,
risk routing keeps every sale, hot-key split equals the plain aggregate, MLlib linear fit equals
the closed-form regression."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkwright.plans import extras, stores, streams
from tests.oracle import assert_matches


def test_combiner_matches_builtin(spark, sf):
    got = {r.brand_id: r for r in extras.order_stats_combined(spark, sf).collect()}
    want = {r.brand_id: r for r in stores.order_amount_stats_job(spark, sf).collect()}
    assert set(got) == set(want)
    for b, w in want.items():
        g = got[b]
        assert g.n == w.n and abs(g.total - w.total) < 1e-6 * max(1, abs(w.total))
        assert (g.mean, g.variance, g.stddev, g.min_amount, g.max_amount) == (w.mean, w.variance, w.stddev, w.min_amount, w.max_amount)


def test_email_domains(spark, sf):
    assert_matches(extras.contact_email_domains(spark, sf), sf, extras.CONTACT_EMAIL_DOMAINS_SQL)


def test_risk_route_keeps_every_sale(spark, data_root):
    tiny = f"{data_root}/sf0.001"
    routed = streams.pos_stream_risk_route(spark, tiny)
    orders = streams.pos_stream_orders(spark, tiny)
    assert routed.count() == orders.count()
    assert {r.route for r in routed.collect()} <= {"follow_up", "normal"}


def test_hot_key_split_equals_plain(spark, sf):
    from sparkwright.operators.aggregates import hot_key_split_sum
    ev = spark.read.parquet(f"{sf}/site_events.parquet")
    hot = ev.groupBy("user_id").count().orderBy(F.col("count").desc()).limit(2).select("user_id")
    got = hot_key_split_sum(ev, "user_id", hot, "n", "amount", "s", "event_id").withColumn("s", F.round("s", 6))
    plain = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("amount"), 6).alias("s"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_mllib_linear_fit_equals_regression(spark, sf):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from sparkwright.plans.retail import brand_revenue_trend, canonical_orders, weekly_sales
    from sparkwright.sources.tables import read_feeds
    w = weekly_sales(canonical_orders(*read_feeds(spark, sf))).where("brand_id = 'brand_a'")
    pts = w.select((F.datediff("week_start", F.lit("2024-01-01")) / 7.0).alias("x"),
                   F.col("revenue_usd").cast("double").alias("label"))
    model = LinearRegression(featuresCol="f", solver="normal", regParam=0.0).fit(
        VectorAssembler(inputCols=["x"], outputCol="f").transform(pts))
    trend = brand_revenue_trend(spark, sf).where("brand_id = 'brand_a'").first()
    assert abs(model.coefficients[0] - trend.slope) < 1e-6 * max(1, abs(trend.slope))
    assert abs(model.intercept - trend.intercept) < 1e-6 * max(1, abs(trend.intercept))
