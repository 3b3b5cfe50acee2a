"""Models on the retail marts: customer segments, churn, recommendations, weekly forecasts and
text embedding/search. Training uses MLlib estimators; per-series forecasting runs one small
NumPy model per series inside ``applyInPandas``, so the work scales with the number of series.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.relational import dense_numbers
from sparkwright.plans.retail import canonical_orders, rfm, weekly_sales
from sparkwright.session import stored
from sparkwright.sources.tables import read_feeds, read_table

# --- segments ---------------------------------------------------------------------------------

SEGMENT_FEATURES = ["recency_days", "frequency", "monetary_usd"]


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column to mean 0 and (sample) deviation 1; one aggregation pass."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                   *[F.stddev(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        s = stats[f"s_{c}"] or 1.0
        out = out.withColumn(f"z_{c}", (F.col(c).cast("double") - F.lit(stats[f"m_{c}"])) / F.lit(s))
    return out


def _nearest(features: list[str], centers: list[list[float]]):
    d = [sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)) for c in centers]
    arr = F.array(*d)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def kmeans_segments(df: DataFrame, features: list[str], k: int = 4, seed: int = 11, max_rounds: int = 100) -> DataFrame:
    """k-means with MLlib, then Lloyd rounds until every row is nearest its own segment's mean.

    Centres are k rows (collected); each round recomputes them from the assignment and reassigns,
    checkpointing the assignment so lineage stays short.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=features, outputCol="_f").transform(df)
    model = KMeans(k=k, seed=seed, featuresCol="_f", maxIter=100, tol=0.0).fit(vec)
    # Assign with column expressions over the k centres rather than shipping the fitted model.
    centers0 = [list(map(float, c)) for c in model.clusterCenters()]
    cur = df.withColumn("segment", _nearest(features, centers0)).checkpoint()
    for _ in range(max_rounds):
        means = cur.groupBy("segment").agg(*[F.avg(f).alias(f) for f in features]).orderBy("segment").collect()
        centers = [[r[f] for f in features] for r in means]
        ids = [r.segment for r in means]
        nearest = _nearest(features, centers)
        new = cur.withColumn("_n", F.element_at(F.array(*[F.lit(i) for i in ids]), nearest + 1)).checkpoint()
        moved = new.where(F.col("_n") != F.col("segment")).count()
        cur = new.withColumn("segment", F.col("_n").cast("int")).drop("_n")
        if moved == 0:
            return cur
    raise RuntimeError("k-means refinement did not settle")


def customer_kmeans_segments(spark: SparkSession, src: str) -> DataFrame:
    """Four recency/frequency/spend segments per customer and brand."""
    r = rfm(canonical_orders(*read_feeds(spark, src)))
    z = standardize(r, SEGMENT_FEATURES)
    seg = kmeans_segments(z, [f"z_{c}" for c in SEGMENT_FEATURES])
    return seg.select("customer_key", "brand_id", F.col("segment").cast("int"))


# --- churn ------------------------------------------------------------------------------------

CHURN_CUTOFF = dt.date(2024, 3, 1)


def churn_features(orders: DataFrame, cutoff: dt.date = CHURN_CUTOFF) -> DataFrame:
    """Per customer: orders, spend and days since the last order before ``cutoff``, and the churn label."""
    known = orders.where(F.col("customer_key").isNotNull())
    before = (known.where(F.col("event_date") < F.lit(cutoff)).groupBy("customer_key", "brand_id")
              .agg(F.count(F.lit(1)).cast("double").alias("orders"), F.sum("amount_usd").cast("double").alias("spend"),
                   F.datediff(F.lit(cutoff), F.max("event_date")).cast("double").alias("days_since")))
    after = known.where(F.col("event_date") >= F.lit(cutoff)).select("customer_key").distinct().withColumn("_back", F.lit(1))
    return (before.join(after, "customer_key", "left")
            .withColumn("churned", F.col("_back").isNull()).drop("_back")
            .withColumn("label", F.col("churned").cast("double")))


def churn_model(features: DataFrame) -> DataFrame:
    """Logistic churn model on order count, spend, recency and brand; scores every customer."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="brand_id", outputCol="_b", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_b"], outputCols=["_bv"]),
        VectorAssembler(inputCols=["orders", "spend", "days_since", "_bv"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.01),
    ])
    # The fitted pipeline is saved and reloaded: a reloaded model carries no training summary, so
    # scoring ships only the model itself to the tasks.
    from pyspark.ml import PipelineModel
    from sparkwright.session import work_dir
    path = work_dir(features.sparkSession, "churn-model")
    pipe.fit(features).write().save(path)
    scored = PipelineModel.load(path).transform(features)
    return scored.select("customer_key", "brand_id", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def retail_churn_model(spark: SparkSession, src: str) -> DataFrame:
    """Churn label and logistic churn probability per customer."""
    return churn_model(churn_features(canonical_orders(*read_feeds(spark, src))))


# --- recommendations --------------------------------------------------------------------------

def recommend_products(orders: DataFrame, catalog: DataFrame, k: int = 5, rank: int = 10, seed: int = 3,
                       first_pass_extra: int = 20) -> DataFrame:
    """Top-k unseen catalog products per customer from implicit-feedback ALS.

    A first pass asks for k + ``first_pass_extra`` items per customer and drops bought ones;
    customers left with fewer than k (heavy buyers) are scored again over enough items to cover
    everything they bought. Products that nobody has bought score 0, as an unknown product does in
    this model, and are offered too. Only a customer who has bought nearly the whole catalogue gets fewer than k.
    """
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.recommendation import ALS
    skus = catalog.where(F.col("brand_id") == "brand_a").select(F.col("source_sku").alias("product_id"))
    bought = (orders.join(skus, "product_id", "left_semi").groupBy("cust_id", "product_id")
              .agg(F.count(F.lit(1)).cast("float").alias("strength")))
    indexer = StringIndexer(inputCol="product_id", outputCol="item", stringOrderType="alphabetAsc").fit(skus)
    # The model takes 32-bit numbers, customer ids are longer.
    users = stored(dense_numbers(bought, "cust_id").withColumn("user", F.col("number").cast("int")).drop("number"), "customer-numbers")
    data = stored(indexer.transform(bought).withColumn("item", F.col("item").cast("int")).join(users, "cust_id"), "purchases")
    model = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, seed=seed,
                maxIter=10, regParam=0.05, coldStartStrategy="drop").fit(data)
    labels = F.array(*[F.lit(x) for x in indexer.labels])  # catalog-bounded item names
    known = model.itemFactors.select(F.col("id").alias("item"))
    unsold = [r.item for r in indexer.transform(skus.distinct()).select(F.col("item").cast("int")).join(known, "item", "left_anti")
              .orderBy("item").limit(k).collect()]
    fresh = F.array(*[F.struct(F.lit(i).alias("item"), F.lit(0.0).cast("float").alias("rating")) for i in unsold]).cast(
        "array<struct<item:int,rating:float>>")

    def unseen(recs: DataFrame) -> DataFrame:
        flat = recs.select("user", F.explode(F.concat("recommendations", fresh)).alias("r")).select(
            "user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score"))
        return flat.join(data.select("user", "item"), ["user", "item"], "left_anti")

    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    first = unseen(model.recommendForAllUsers(k + first_pass_extra)).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).cache()
    short = (data.select("user").distinct().join(
        first.groupBy("user").count().where(F.col("count") >= k).select("user"), "user", "left_anti"))
    out = first
    if not short.isEmpty():
        need = data.join(short, "user").groupBy("user").count().agg(F.max("count")).first()[0] + k
        again = unseen(model.recommendForUserSubset(short, int(need))).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        out = first.join(short, "user", "left_anti").unionByName(again)
    return out.join(users, "user").select("cust_id", F.col("rank").cast("int"),
                      F.element_at(labels, F.col("item") + 1).alias("product_id"), "score")


def product_recommend(spark: SparkSession, src: str) -> DataFrame:
    """Five unseen brand A catalog products per customer from implicit ALS."""
    return recommend_products(read_table(spark, src, "brand_a_orders"), read_table(spark, src, "product_catalog"))


# --- weekly forecasting -----------------------------------------------------------------------

HORIZON = 8
Z80 = 1.2815515655446004  # standard normal quantile for a central 80% interval

FORECAST_SCHEMA = ("brand_id string, week_start date, step int, forecast double, lower_80 double, "
                   "upper_80 double, model string")


def _fit_ar_diff(y: np.ndarray, p: int):
    """Least-squares AR(p) with intercept on first differences; returns (coef, sigma2, aic) or None."""
    d = np.diff(y)
    n = len(d) - p
    if n < p + 2:
        return None
    X = np.column_stack([np.ones(n)] + [d[p - i - 1:len(d) - i - 1] for i in range(p)])
    t = d[p:]
    coef, *_ = np.linalg.lstsq(X, t, rcond=None)
    resid = t - X @ coef
    sigma2 = float(resid @ resid / n) if n else 0.0
    aic = n * np.log(max(sigma2, 1e-12)) + 2 * (p + 1)
    return coef, sigma2, aic


def forecast_series(y: np.ndarray, horizon: int = HORIZON) -> tuple[np.ndarray, np.ndarray, str]:
    """Point forecasts and standard errors for ``horizon`` steps of an integrated AR model chosen
    by AIC among p = 0..2 (p = 0 is a random walk with drift)."""
    best = None
    for p in range(0, 3):
        fit = _fit_ar_diff(y, p)
        if fit is not None and (best is None or fit[2] < best[1][2]):
            best = (p, fit)
    if best is None:
        last = y[-1] if len(y) else 0.0
        return np.full(horizon, last), np.full(horizon, np.nan), "naive"
    p, (coef, sigma2, _) = best
    d = list(np.diff(y))
    level = y[-1]
    fc = []
    for _ in range(horizon):
        nxt = coef[0] + sum(coef[i + 1] * d[-1 - i] for i in range(p))
        d.append(nxt)
        level = level + nxt
        fc.append(level)
    # psi weights of the differenced AR, cumulated for the integrated series
    psi = [1.0]
    for j in range(1, horizon):
        psi.append(sum(coef[i + 1] * psi[j - 1 - i] for i in range(p) if j - 1 - i >= 0))
    cum = np.cumsum(psi)
    se = np.sqrt(sigma2 * np.cumsum(cum ** 2))
    return np.array(fc), se, f"ARIMA({p},1,0)"


def _forecast_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("week_start")
    y = pdf["y"].to_numpy(dtype=float)
    fc, se, name = forecast_series(y, horizon)
    last = pd.Timestamp(pdf["week_start"].iloc[-1])
    return pd.DataFrame({
        "brand_id": pdf["brand_id"].iloc[0],
        "week_start": [(last + pd.Timedelta(weeks=h + 1)).date() for h in range(horizon)],
        "step": np.arange(1, horizon + 1, dtype="int32"),
        "forecast": fc, "lower_80": fc - Z80 * se, "upper_80": fc + Z80 * se, "model": name})


def fill_weeks(weekly: DataFrame) -> DataFrame:
    """Series without gaps: every Monday between a brand's first and last week, missing weeks 0."""
    span = weekly.groupBy("brand_id").agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    spine = span.select("brand_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (spine.join(weekly, ["brand_id", "week_start"], "left")
            .select("brand_id", "week_start", F.coalesce(F.col("revenue_usd").cast("double"), F.lit(0.0)).alias("y")))


def forecast(weekly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One model per brand series; each group is one short series, so groups stay small."""
    return fill_weeks(weekly).groupBy("brand_id").applyInPandas(lambda pdf: _forecast_group(pdf, horizon),
                                                                  FORECAST_SCHEMA)


def retail_forecast(spark: SparkSession, src: str) -> DataFrame:
    """Eight weekly revenue forecasts per brand with 80% intervals."""
    return forecast(weekly_sales(canonical_orders(*read_feeds(spark, src)), as_of=None))


def evaluate_forecast(weekly: DataFrame, holdout: int = 4) -> DataFrame:
    """Fit on all but the last ``holdout`` weeks per brand and score against them."""
    filled = fill_weeks(weekly)
    w = Window.partitionBy("brand_id").orderBy(F.col("week_start").desc())
    ranked = filled.withColumn("_back", F.row_number().over(w))
    train = ranked.where(F.col("_back") > holdout).drop("_back").withColumnRenamed("y", "revenue_usd")
    test = ranked.where(F.col("_back") <= holdout).select("brand_id", "week_start", F.col("y").alias("actual"))
    fc = forecast(train, holdout).select("brand_id", "week_start", "forecast")
    e = test.join(fc, ["brand_id", "week_start"])
    err = F.col("actual") - F.col("forecast")
    return (e.groupBy("brand_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 (F.avg(F.try_divide(F.abs(err), F.abs("actual"))) * 100).alias("mape"),
                 (F.avg(F.try_divide(2 * F.abs(err), F.abs("actual") + F.abs("forecast"))) * 100).alias("smape")))


def retail_forecast_evaluate(spark: SparkSession, src: str) -> DataFrame:
    """MAE, MSE, RMSE, MAPE and sMAPE per brand on the last held-out weeks."""
    return evaluate_forecast(weekly_sales(canonical_orders(*read_feeds(spark, src)), as_of=None))


def decompose(weekly: DataFrame, period: int = 4) -> DataFrame:
    """Additive decomposition per brand: centred moving-average trend, mean seasonal effect per
    position in the period (centred to sum 0), and remainder. Windows per brand series."""
    s = fill_weeks(weekly)
    w = Window.partitionBy("brand_id").orderBy("week_start")
    half = period // 2
    if period % 2 == 0:
        # 2×period moving average: the mean of two adjacent period-long means, centred on the row.
        s = s.withColumn("_ma", F.avg("y").over(w.rowsBetween(-half, half - 1)))
        s = s.withColumn("_n", F.count(F.lit(1)).over(w.rowsBetween(-half, half)))
        s = s.withColumn("trend", F.when(F.col("_n") == period + 1, (F.col("_ma") + F.lead("_ma").over(w)) / 2))
    else:
        s = s.withColumn("_n", F.count(F.lit(1)).over(w.rowsBetween(-half, half)))
        s = s.withColumn("trend", F.when(F.col("_n") == period, F.avg("y").over(w.rowsBetween(-half, half))))
    s = s.withColumn("_pos", (F.row_number().over(w) - 1) % period)
    s = s.withColumn("_eff", F.avg(F.col("y") - F.col("trend")).over(Window.partitionBy("brand_id", "_pos")))
    s = s.withColumn("season", F.col("_eff") - F.avg("_eff").over(Window.partitionBy("brand_id")))
    return s.select("brand_id", "week_start", F.col("y").alias("revenue_usd"), "trend", "season",
                    (F.col("y") - F.col("trend") - F.col("season")).alias("remainder"))


def retail_forecast_decompose(spark: SparkSession, src: str) -> DataFrame:
    """Weekly revenue per brand split into trend, season and remainder."""
    return decompose(weekly_sales(canonical_orders(*read_feeds(spark, src)), as_of=None))


# --- text embedding and search ----------------------------------------------------------------

EMBED_DIM = 256


def embedding_pipeline(dim: int = EMBED_DIM):
    """Lexical embedding: tokens → hashed term counts → unit length (JVM-side MLlib stages)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim),
        Normalizer(inputCol="_tf", outputCol="_unit", p=2.0),
    ])


def embed_texts(df: DataFrame, id_col: str, text_col: str, dim: int = EMBED_DIM) -> DataFrame:
    """Hashed-term unit vectors for a text column, with a hash of each text."""
    from pyspark.ml.functions import vector_to_array
    src = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    model = embedding_pipeline(dim).fit(src)
    return model.transform(src).select(id_col, F.sha2("_text", 256).alias("text_hash"),
                                       vector_to_array("_unit").alias("embedding"))


def refresh_embeddings(catalog: DataFrame, previous: DataFrame | None, dim: int = EMBED_DIM) -> DataFrame:
    """Embeddings for every product, recomputing only rows whose description changed.

    ``previous``: (source_sku, text_hash, embedding). Unchanged rows are kept as they are; new or
    changed rows (by text hash) are embedded; removed products drop out.
    """
    cur = catalog.select("source_sku", F.sha2(F.coalesce("description", F.lit("")), 256).alias("text_hash"),
                         "description")
    if previous is None:
        changed = cur
        kept = None
    else:
        kept = previous.join(cur.select("source_sku", "text_hash"), ["source_sku", "text_hash"], "left_semi")
        changed = cur.join(previous.select("source_sku", "text_hash"), ["source_sku", "text_hash"], "left_anti")
    fresh = embed_texts(changed, "source_sku", "description", dim).withColumn("recomputed", F.lit(True))
    if kept is None:
        return fresh
    return kept.select("source_sku", "text_hash", "embedding").withColumn("recomputed", F.lit(False)).unionByName(fresh)


def product_text_embed(spark: SparkSession, src: str) -> DataFrame:
    """Embeddings of every catalog description (first build: all rows are computed)."""
    return refresh_embeddings(read_table(spark, src, "product_catalog"), None)


def text_search(embedded: DataFrame, phrase: str, k: int = 10, dim: int = EMBED_DIM) -> DataFrame:
    """Products whose description embeddings are closest (cosine) to the phrase's embedding."""
    from sparkwright.operators.vectors import knn_exact
    spark = embedded.sparkSession
    q = embed_texts(spark.createDataFrame([(0, phrase)], "query_id bigint, text string"), "query_id", "text", dim)
    # knn_exact keys candidates by a numeric id: a 64-bit hash of the SKU.
    numbered = embedded.select("source_sku", F.col("embedding").alias("v")).withColumn("vec_id", F.xxhash64("source_sku"))
    hits = knn_exact(numbered.select("vec_id", "v"), q.select("query_id", F.col("embedding").alias("q")), k)
    return (hits.join(numbered.select("vec_id", "source_sku"), "vec_id")
            .select(F.lit(phrase).alias("phrase"), "rank", "source_sku", (1 - F.col("distance")).alias("score")))


SEARCH_PHRASE = "waterproof outdoor jacket"


def product_text_search(spark: SparkSession, src: str) -> DataFrame:
    """Catalog products whose descriptions best match the search phrase."""
    catalog = read_table(spark, src, "product_catalog")
    return text_search(refresh_embeddings(catalog, None), SEARCH_PHRASE).join(
        catalog.select("source_sku", "name", "category"), "source_sku")
