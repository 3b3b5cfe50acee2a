"""Web and app event analytics: dedup, sessions, funnels, daily revenue ETL, hot-key aggregation.

Site events are retried (exact repeats), arrive up to three days late, and one shared kiosk login
is far heavier than any other user. Queries that need per-user order use the chunked scan of
:mod:`sparkwright.operators.windows`; per-user sums use a salted two-phase aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import salted_group_sum
from sparkwright.operators.relational import global_top_k, keep_latest
from sparkwright.operators.windows import sessionize
from sparkwright.sources.tables import read_table

FUNNEL_TYPES = ["page_view", "click", "add_to_cart", "purchase", "search", "error"]
GBP_TO_USD = 1.27
SESSION_GAP_SECONDS = 30 * 60


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy ingested first."""
    return keep_latest(events, ["event_id"], [F.col("ingest_ts")])


def event_dedup_report(events: DataFrame) -> DataFrame:
    """The deduplicated events with the reported columns."""
    return dedup_events(events).select("event_id", "event_ts", "user_id", "event_type", "amount", "ingest_ts")


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user session (gap of more than ``gap_seconds`` starts a new one)."""
    e = (events.where(F.col("user_id").isNotNull())
         .select("event_id", "user_id", "event_ts", "event_type").dropDuplicates(["event_id"]))
    numbered = sessionize(e, "user_id", "event_ts", "event_id", gap_seconds)
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases")))


def funnel_pivot(events: DataFrame) -> DataFrame:
    """Event counts by country (NULL → UNKNOWN) and normalised event type, zero-filled."""
    e = events.select(F.coalesce(F.upper("country"), F.lit("UNKNOWN")).alias("country"),
                      F.lower(F.trim("event_type")).alias("event_type"))
    p = e.groupBy("country").pivot("event_type", FUNNEL_TYPES).agg(F.count(F.lit(1)))
    return p.select("country", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in FUNNEL_TYPES])


def hot_user_counts(events: DataFrame, salts: int = 16) -> DataFrame:
    """Events and amount per user; keys are salted so a dominant login spreads over many tasks."""
    s = salted_group_sum(events, "user_id", salt_from="event_id", salts=salts,
                         count_as="events", sum_col="amount", sum_as="amount")
    return s.select("user_id", "events", F.round("amount", 2).alias("amount"))


def top_pages(spark: SparkSession, events: DataFrame, pages: list[str] | None = None,
              min_views: int = 1, k: int = 20) -> DataFrame:
    """Most viewed pages, optionally only ``pages``, with at least ``min_views`` views.

    The page list and threshold are bound as typed SQL parameters, never spliced into the text.
    """
    views = spark.sql(
        """SELECT page, count(*) AS views FROM {events}
           WHERE event_type = 'page_view' AND (NOT :use_list OR array_contains(:pages, page))
           GROUP BY page HAVING count(*) >= :min_views""",
        args={"pages": F.array(*[F.lit(p) for p in (pages or [""])]), "use_list": bool(pages),
              "min_views": min_views},
        events=events)
    top = global_top_k(views, [F.col("views").desc(), F.col("page")], k)
    return top.select(F.col("rank").cast("int"), "page", "views")


def daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue by day, country and event type (GB converted to USD), with a 7-day rolling sum.

    Amounts are cents, so the conversion, sums and means run in exact decimals and round half
    away from zero; results are returned as doubles.
    """
    from pyspark.sql import Window
    cents = F.col("amount").cast("decimal(20,2)")
    e = (events.where(F.col("amount").isNotNull())
         .withColumn("country", F.upper(F.trim("country")))
         .withColumn("amount_usd", F.when(F.col("country") == "GB", cents * F.lit(GBP_TO_USD).cast("decimal(3,2)"))
                     .otherwise(cents)))
    d = (e.groupBy("event_date", "country", "event_type")
         .agg(F.count(F.lit(1)).alias("event_count"), F.round(F.sum("amount_usd"), 2).alias("total"),
              F.round(F.avg("amount_usd"), 2).alias("avg")))
    w = Window.partitionBy("country", "event_type").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return d.select("event_date", "country", "event_type", "event_count",
                    F.col("total").cast("double").alias("total_usd"), F.col("avg").cast("double").alias("avg_usd"),
                    F.sum("total").over(w).cast("double").alias("rolling_7d_usd"))


def daily_summary(events: DataFrame, day: dt.date) -> DataFrame:
    """One day's purchases by country and page, with buyers new to the site before that day."""
    buys = (events.where((F.col("event_type") == "purchase") & (F.col("event_date") == F.lit(day)))
            .dropDuplicates(["event_id"]))
    known = (events.where((F.col("event_date") < F.lit(day)) & F.col("user_id").isNotNull())
             .select("user_id").distinct().withColumn("_known", F.lit(True)))
    # Only the day's buyers are looked up: semi-join the history to them before the outer join.
    known = known.join(buys.select("user_id").distinct(), "user_id", "left_semi")
    j = buys.join(known, "user_id", "left")
    return (j.groupBy("country", "page")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
                 F.count_if(F.col("_known").isNull()).alias("new_buyers"),
                 F.round(F.sum(F.col("amount").cast("decimal(20,2)")), 2).cast("double").alias("revenue")))


# --- path-based jobs --------------------------------------------------------------------------

def run_daily_revenue(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Daily ETL: read events from ``input_path``, write the summary table (partitioned by day) and
    a flat Parquet copy next to it; returns the stored summary."""
    summary = daily_revenue(spark.read.parquet(input_path))
    summary.write.mode("overwrite").partitionBy("event_date").parquet(f"{output_path}/summary")
    stored = spark.read.parquet(f"{output_path}/summary")
    stored.write.mode("overwrite").parquet(f"{output_path}/summary_copy")
    return stored


def run_daily_summary(spark: SparkSession, input_path: str, output_path: str, day: dt.date) -> DataFrame:
    """Summarise one day's purchases and overwrite only that day's partition of ``output_path``."""
    out = daily_summary(spark.read.parquet(input_path), day).withColumn("day", F.lit(day))
    out.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day").parquet(output_path)
    return spark.read.parquet(output_path).where(F.col("day") == F.lit(day))


# --- entry points -----------------------------------------------------------------------------

def _events(spark, src):
    return read_table(spark, src, "site_events")


def product_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views, carts and purchases per product page, with their rates and the product's name and category."""
    kind = F.lower(F.trim("event_type"))
    products = (events.where(F.col("page").startswith("/p/")).select("event_id", F.expr("substring(page, 4)").alias("product_id"), kind.alias("kind"))
                .dropDuplicates(["event_id"]))
    counts = products.groupBy("product_id").agg(*[F.count_if(F.col("kind") == k).alias(n) for k, n in (
        ("page_view", "page_views"), ("add_to_cart", "carts"), ("purchase", "purchases"))])
    known = catalog.select(F.col("source_sku").alias("product_id"), "name", F.lower(F.trim("category")).alias("category"))
    rate = [F.when(F.col("page_views") > 0, F.col(c) / F.col("page_views")).alias(n) for c, n in (("carts", "cart_rate"), ("purchases", "purchase_rate"))]
    return counts.join(known, "product_id", "left").select("product_id", "name", "category", "page_views", "carts", "purchases", *rate)


def site_product_funnel(spark: SparkSession, src: str) -> DataFrame:
    """From product page views to purchases, per product."""
    return product_funnel(_events(spark, src), read_table(spark, src, "product_catalog"))


SITE_PRODUCT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, substr(page, 4) AS product_id, lower(trim(event_type)) AS kind
           FROM site_events WHERE starts_with(page, '/p/')),
c AS (SELECT product_id, count(*) FILTER (kind = 'page_view') AS page_views, count(*) FILTER (kind = 'add_to_cart') AS carts,
             count(*) FILTER (kind = 'purchase') AS purchases FROM e GROUP BY 1)
SELECT product_id, name, lower(trim(category)) AS category, page_views, carts, purchases,
       carts / nullif(CAST(page_views AS DOUBLE), 0) AS cart_rate, purchases / nullif(CAST(page_views AS DOUBLE), 0) AS purchase_rate
FROM c LEFT JOIN product_catalog ON source_sku = product_id
"""


def ab_test(events: DataFrame, control: str = "A/B:blue") -> DataFrame:
    """Click-through rate, average order value and their lift over ``control`` per test variant.

    A variant is a tag starting with ``A/B:``. A user belongs to the variant of their earliest
    event that carries one, and only events from that one on count. Users without a variant are
    left out; a rate without a divisor is NULL.
    """
    e = dedup_events(events.where(F.col("user_id").isNotNull()).select(
        "event_id", "ingest_ts", "event_ts", "user_id", "event_type", "amount", "tags"))
    e = e.select("user_id", F.struct("event_ts", "event_id").alias("at"), F.lower(F.trim("event_type")).alias("kind"), "amount",
                 F.get(F.filter("tags", lambda t: t.startswith("A/B:")), 0).alias("variant"))
    first = (e.where(F.col("variant").isNotNull()).groupBy("user_id")
             .agg(F.min(F.struct("at", "variant")).alias("first"))
             .select("user_id", F.col("first.at").alias("since"), "first.variant"))
    bought = (F.col("kind") == "purchase") & (F.col("amount") > 0)
    per = (e.drop("variant").join(first, "user_id").where(F.col("at") >= F.col("since"))
           .groupBy("variant")
           .agg(F.count_distinct("user_id").alias("users"), F.count_if(F.col("kind") == "page_view").alias("page_views"),
                F.count_if(F.col("kind") == "click").alias("clicks"), F.count_if(bought).alias("orders"),
                F.avg(F.when(bought, F.col("amount"))).alias("average_order_value"))
           .withColumn("click_through_rate", F.try_divide("clicks", "page_views")))

    def lift(rate: str):
        base = F.max(F.when(F.col("variant") == control, F.col(rate))).over(Window.partitionBy(F.lit(0)))  # one row per variant
        return F.try_divide(F.col(rate), base) - 1

    return per.select("variant", "users", "page_views", "clicks", "click_through_rate", "orders", "average_order_value",
                      lift("click_through_rate").alias("ctr_lift"), lift("average_order_value").alias("aov_lift"))


def site_ab_test(spark: SparkSession, src: str) -> DataFrame:
    """Results of the site's A/B test per variant."""
    return ab_test(_events(spark, src))


SITE_AB_TEST_SQL = """
WITH e AS (
  SELECT user_id, event_ts, event_id, lower(trim(event_type)) AS kind, amount,
         list_filter(tags, lambda t: starts_with(t, 'A/B:'))[1] AS tag
  FROM (SELECT * FROM site_events WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
), f AS (
  SELECT user_id, event_ts AS ts0, event_id AS id0, tag AS variant FROM e WHERE tag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1
), v AS (
  SELECT variant, count(DISTINCT user_id) AS users, count(*) FILTER (kind = 'page_view') AS page_views,
         count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'purchase' AND amount > 0) AS orders,
         avg(amount) FILTER (kind = 'purchase' AND amount > 0) AS average_order_value
  FROM e JOIN f USING (user_id) WHERE (event_ts, event_id) >= (ts0, id0) GROUP BY variant
), r AS (SELECT *, clicks / nullif(page_views, 0) AS ctr FROM v)
SELECT variant, users, page_views, clicks, ctr AS click_through_rate, orders, average_order_value,
       ctr / nullif((SELECT ctr FROM r WHERE variant = 'A/B:blue'), 0) - 1 AS ctr_lift,
       average_order_value / nullif((SELECT average_order_value FROM r WHERE variant = 'A/B:blue'), 0) - 1 AS aov_lift
FROM r
"""


def site_event_dedup(spark: SparkSession, src: str) -> DataFrame:
    """One row per site event id (earliest ingested copy)."""
    return event_dedup_report(_events(spark, src))


def site_sessionize(spark: SparkSession, src: str) -> DataFrame:
    """User sessions of the site events (30-minute gap)."""
    return sessions(_events(spark, src))


def site_funnel_pivot(spark: SparkSession, src: str) -> DataFrame:
    """Event counts per country and event type, zero-filled."""
    return funnel_pivot(_events(spark, src))


def site_hot_user_counts(spark: SparkSession, src: str) -> DataFrame:
    """Events and amount per user, computed in two salted phases."""
    return hot_user_counts(_events(spark, src))


def top_search_pages(spark: SparkSession, src: str) -> DataFrame:
    """The 20 most viewed pages."""
    return top_pages(spark, _events(spark, src))


def site_daily_revenue(spark: SparkSession, src: str) -> DataFrame:
    """Daily revenue per country and event type with a 7-day rolling sum."""
    return daily_revenue(_events(spark, src))


SUMMARY_DAY = dt.date(2024, 3, 15)


def site_daily_summary(spark: SparkSession, src: str) -> DataFrame:
    """Purchases of the default day by country and page, with new buyers."""
    return daily_summary(_events(spark, src), SUMMARY_DAY)


# --- reference SQL (DuckDB dialect) -------------------------------------------------------------

SITE_EVENT_DEDUP_SQL = """
SELECT event_id, event_ts, user_id, event_type, amount, ingest_ts FROM site_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
"""

SITE_SESSIONIZE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, event_ts, event_type FROM site_events WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY 1, 2
"""

SITE_FUNNEL_PIVOT_SQL = """
SELECT coalesce(upper(country), 'UNKNOWN') AS country,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'page_view') AS page_view,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'click') AS click,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchase,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'search') AS search,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'error') AS error
FROM site_events GROUP BY 1
"""

SITE_HOT_USER_COUNTS_SQL = """
SELECT user_id, count(*) AS events, round(sum(amount), 2) AS amount FROM site_events GROUP BY 1
"""

TOP_SEARCH_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page) AS INTEGER) AS rank, page, count(*) AS views
FROM site_events WHERE event_type = 'page_view' GROUP BY page HAVING count(*) >= 1
ORDER BY views DESC, page LIMIT 20
"""

SITE_DAILY_REVENUE_SQL = """
WITH e AS (
  SELECT event_date, upper(trim(country)) AS country, event_type,
         CASE WHEN upper(trim(country)) = 'GB' THEN CAST(amount AS DECIMAL(20,2)) * 1.27
              ELSE CAST(amount AS DECIMAL(20,2)) END AS amount_usd
  FROM site_events WHERE amount IS NOT NULL
), d AS (
  SELECT event_date, country, event_type, count(*) AS event_count, round(sum(amount_usd), 2) AS total,
         CAST(sum(amount_usd * 10000) AS HUGEINT) AS s4
  FROM e GROUP BY 1, 2, 3
)
SELECT event_date, country, event_type, event_count, CAST(total AS DOUBLE) AS total_usd,
       sign(s4) * ((abs(s4) + 50 * event_count) // (100 * event_count)) / 100.0 AS avg_usd,
       CAST(sum(total) OVER (PARTITION BY country, event_type ORDER BY date_diff('day', DATE '1970-01-01', event_date)
                             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_7d_usd
FROM d
"""

SITE_DAILY_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT ON (event_id) * FROM site_events WHERE event_type = 'purchase' AND event_date = DATE '2024-03-15'),
k AS (SELECT DISTINCT user_id FROM site_events WHERE event_date < DATE '2024-03-15' AND user_id IS NOT NULL)
SELECT country, page, count(*) AS purchases, count(DISTINCT b.user_id) AS buyers,
       count(*) FILTER (WHERE k.user_id IS NULL) AS new_buyers,
       CAST(round(sum(CAST(amount AS DECIMAL(20,2))), 2) AS DOUBLE) AS revenue
FROM b LEFT JOIN k ON b.user_id = k.user_id GROUP BY 1, 2
"""
