"""Models: segment optimality, churn AUC, recommendation rules, forecasts, decomposition, embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkwright.plans import ml


def test_segments_are_local_optimum(spark, sf):
    seg = ml.customer_kmeans_segments(spark, sf)
    from sparkwright.plans.retail import canonical_orders, rfm
    from sparkwright.sources.tables import read_feeds
    r = rfm(canonical_orders(*read_feeds(spark, sf))).join(seg, ["customer_key", "brand_id"]).collect()
    x = np.array([[row.recency_days, row.frequency, float(row.monetary_usd)] for row in r], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    s = np.array([row.segment for row in r])
    assert set(s) <= {0, 1, 2, 3}
    means = {g: z[s == g].mean(axis=0) for g in set(s)}
    for i in range(len(z)):
        d = {g: ((z[i] - m) ** 2).sum() for g, m in means.items()}
        assert d[s[i]] <= min(d.values()) + 1e-9


def _auc(y, p):
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_churn_beats_chance(spark, sf):
    rows = ml.retail_churn_model(spark, sf).collect()
    y = np.array([int(r.churned) for r in rows])
    p = np.array([r.churn_probability for r in rows])
    assert len({r.customer_key for r in rows}) == len(rows)
    assert ((p >= 0) & (p <= 1)).all()
    assert _auc(y, p) >= 0.6


def test_recommendations_follow_rules(spark, sf):
    recs = ml.product_recommend(spark, sf).collect()
    orders = spark.read.parquet(f"{sf}/brand_a_orders.parquet")
    cat = {r.source_sku for r in spark.read.parquet(f"{sf}/product_catalog.parquet").where("brand_id = 'brand_a'").collect()}
    bought = {}
    for r in orders.where(F.col("product_id").isNotNull()).select("cust_id", "product_id").distinct().collect():
        if r.product_id in cat:
            bought.setdefault(r.cust_id, set()).add(r.product_id)
    by = {}
    for r in recs:
        by.setdefault(r.cust_id, []).append(r)
    assert set(by) == set(bought)
    for c, rs in by.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == [1, 2, 3, 4, 5]
        assert len({r.product_id for r in rs}) == 5
        assert all(r.product_id in cat and r.product_id not in bought[c] for r in rs)
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))


def test_recommendations_with_long_ids_and_unsold_products(spark):
    """A customer id beyond 32 bits is served, and a product without buyers fills an otherwise short list."""
    catalog = spark.createDataFrame([(f"P{i}", "brand_a") for i in range(6)] + [("Q", "brand_b")], "source_sku string, brand_id string")
    base = 1 << 40
    orders = spark.createDataFrame([(base + c, f"P{p}") for c in range(8) for p in range(5) if p != c % 5] + [(base, "Q"), (base, None)],
                                   "cust_id bigint, product_id string")
    found = ml.recommend_products(orders, catalog, k=2, rank=2).collect()
    by = {c: {r.product_id for r in found if r.cust_id == base + c} for c in range(8)}
    assert len(found) == 16 and by == {c: {f"P{c % 5}", "P5"} for c in range(8)}


def test_forecasts_and_evaluation(spark, sf):
    fc = ml.retail_forecast(spark, sf).collect()
    brands = {r.brand_id for r in fc}
    assert len(fc) == 8 * len(brands) and brands
    assert all(r.lower_80 <= r.forecast <= r.upper_80 for r in fc if r.lower_80 == r.lower_80)
    ev = ml.retail_forecast_evaluate(spark, sf).collect()
    assert {r.brand_id for r in ev} and all(r.rmse >= 0 and abs(r.rmse ** 2 - r.mse) < 1e-6 * max(1, r.mse) for r in ev)


def test_forecast_recovers_a_planted_trend():
    y = 100 + 5 * np.arange(20.0)
    fc, se, name = ml.forecast_series(y, 3)
    assert np.allclose(fc, [200, 205, 210])


def test_decomposition_adds_up(spark, sf):
    rows = ml.retail_forecast_decompose(spark, sf).collect()
    for r in rows:
        if r.trend is not None:
            assert abs(r.trend + r.season + r.remainder - r.revenue_usd) < 1e-6


def test_embeddings_recompute_only_changed(spark, sf):
    cat = spark.read.parquet(f"{sf}/product_catalog.parquet")
    first = ml.refresh_embeddings(cat, None).cache()
    changed = cat.withColumn("description", F.when(F.col("source_sku") == "SKU-A-1000", F.lit("new text"))
                             .otherwise(F.col("description")))
    second = ml.refresh_embeddings(changed, first.drop("recomputed")).collect()
    assert len(second) == cat.count()
    assert {r.source_sku for r in second if r.recomputed} == {"SKU-A-1000"}


def test_text_search_finds_exact_description(spark, sf):
    cat = spark.read.parquet(f"{sf}/product_catalog.parquet")
    row = cat.where("description is not null").orderBy("source_sku").first()
    hits = ml.text_search(ml.refresh_embeddings(cat, None), row.description, k=3).collect()
    assert hits[0].score > 0.999 or any(h.source_sku == row.source_sku for h in hits)
