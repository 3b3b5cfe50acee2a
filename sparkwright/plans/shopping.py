"""How people shop: which campaigns lead to purchases, which products go together, and which customers come back."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.retail import CANONICAL_ORDERS_SQL, canonical_orders
from sparkwright.plans.site import dedup_events
from sparkwright.sources.tables import read_feeds, read_table

# --- campaign attribution -----------------------------------------------------------------------


class CreditTags:
    """Table function over one session's events in order: a row for each tag that a purchase credits.

    It remembers the tags seen so far, not the events, so a long session costs no more memory than a short one.
    """

    def __init__(self):
        self.seen = set()

    def eval(self, event: Row) -> Iterator[tuple]:
        self.seen.update(t for t in event["tags"] or [] if t is not None)
        if event["bought"]:
            for tag in sorted(self.seen) or [None]:
                yield tag, event["amount"] / max(1, len(self.seen))


def campaign_attribution(events: DataFrame) -> DataFrame:
    """Purchase revenue credited in equal parts to all campaign tags seen in the session up to the purchase."""
    spark = events.sparkSession
    bought = F.coalesce((F.lower(F.trim("event_type")) == "purchase") & (F.col("amount") > 0), F.lit(False))
    useful = dedup_events(events).select("session_id", "event_ts", "event_id", "tags", "amount", bought.alias("bought"))
    spark.udtf.register("credit_tags", F.udtf(CreditTags, returnType="tag string, credit double"))
    credits = spark.sql("SELECT * FROM credit_tags(TABLE({events}) PARTITION BY session_id ORDER BY (event_ts, event_id))",
                        events=useful.where("bought OR size(tags) > 0"))
    return spark.sql("""
        SELECT tag, count(*) AS purchases, sum(credit) AS credited_revenue, sum(credit) / sum(sum(credit)) OVER () AS revenue_share
        FROM {credits} GROUP BY tag""", credits=credits)


def site_campaign_attribution(spark: SparkSession, src: str) -> DataFrame:
    """Site purchase revenue by the campaign tags seen earlier in the same session."""
    return campaign_attribution(read_table(spark, src, "site_events"))


CAMPAIGN_ATTRIBUTION_SQL = """
WITH events AS (
    SELECT DISTINCT ON (event_id) session_id, event_ts, event_id, tags, amount,
           coalesce(lower(trim(event_type)) = 'purchase' AND amount > 0, false) AS bought
    FROM site_events
), purchases AS (SELECT * FROM events WHERE bought), seen AS (
    SELECT session_id, event_ts, event_id, unnest(tags) AS tag FROM events
), credited AS (
    SELECT DISTINCT p.event_id, p.amount, s.tag FROM purchases p LEFT JOIN seen s
      ON s.session_id = p.session_id AND s.tag IS NOT NULL AND (s.event_ts, s.event_id) <= (p.event_ts, p.event_id)
), parts AS (SELECT tag, amount / count(*) OVER (PARTITION BY event_id) AS credit FROM credited)
SELECT tag, count(*) AS purchases, sum(credit) AS credited_revenue, sum(credit) / (SELECT sum(amount) FROM purchases) AS revenue_share
FROM parts GROUP BY tag
"""

# --- baskets ------------------------------------------------------------------------------------


def basket_pairs(orders: DataFrame) -> DataFrame:
    """Pairs of products bought in one order: how often, and how much more often than by chance (``lift``)."""
    products = F.array_sort(F.array_distinct(F.filter(F.col("line_items.variant_id"), lambda v: v.isNotNull())))
    baskets = orders.dropDuplicates(["transaction_id"]).select(products.alias("products")).where(F.size("products") > 0)
    counts = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    total = baskets.agg(F.count("*").alias("total"))
    with_a, with_b = (counts.select(F.col("product").alias(f"product_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    return pairs.join(with_a, "product_a").join(with_b, "product_b").withColumn("total", total.scalar()).select(
        "product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("confidence_a"), (F.col("baskets") / F.col("n_b")).alias("confidence_b"),
        (F.col("baskets") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def web_basket_pairs(spark: SparkSession, src: str) -> DataFrame:
    """Web-shop products that are bought together."""
    return basket_pairs(read_table(spark, src, "brand_c_orders"))


BASKET_PAIRS_SQL = """
WITH baskets AS (
    SELECT transaction_id, unnest(list_distinct(list_transform(any_value(line_items), lambda x: x.variant_id))) AS product
    FROM brand_c_orders GROUP BY transaction_id
), known AS (SELECT * FROM baskets WHERE product IS NOT NULL), counts AS (SELECT product, count(*) AS n FROM known GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets, count(*) / any_value(ca.n) AS confidence_a, count(*) / any_value(cb.n) AS confidence_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM known) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM known a JOIN known b ON a.transaction_id = b.transaction_id AND a.product < b.product
JOIN counts ca ON ca.product = a.product JOIN counts cb ON cb.product = b.product GROUP BY 1, 2
"""

# --- cohorts ------------------------------------------------------------------------------------


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share and spend of each week's new customers in the weeks after their first order, per brand."""
    week = F.to_date(F.date_trunc("week", "event_date"))
    weekly = (orders.where(F.col("customer_key").isNotNull()).groupBy("brand_id", "customer_key", week.alias("week"))
              .agg(F.sum("amount_usd").alias("spent")))
    first = weekly.groupBy("brand_id", "customer_key").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("brand_id", "cohort_week").agg(F.count("*").alias("cohort_customers"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = weekly.join(first, ["brand_id", "customer_key"]).groupBy("brand_id", "cohort_week", since.alias("weeks_since")).agg(
        F.count("*").alias("active_customers"), F.sum("spent").cast("decimal(38,2)").alias("revenue_usd"))
    return active.join(sizes, ["brand_id", "cohort_week"]).select(
        "brand_id", "cohort_week", "weeks_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue_usd")


def retail_cohort_retention(spark: SparkSession, src: str) -> DataFrame:
    """How many of each week's new customers come back, and what they spend."""
    return cohort_retention(canonical_orders(*read_feeds(spark, src)))


COHORT_RETENTION_SQL = f"""
WITH orders AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week FROM ({CANONICAL_ORDERS_SQL}) WHERE customer_key IS NOT NULL),
cohorts AS (SELECT brand_id, customer_key, min(week) AS cohort_week FROM orders GROUP BY 1, 2),
sizes AS (SELECT brand_id, cohort_week, count(*) AS cohort_customers FROM cohorts GROUP BY 1, 2)
SELECT brand_id, cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_since, any_value(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_key) AS active_customers, count(DISTINCT customer_key) / any_value(cohort_customers) AS retention,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd
FROM orders JOIN cohorts USING (brand_id, customer_key) JOIN sizes USING (brand_id, cohort_week) GROUP BY 1, 2, 3
"""
