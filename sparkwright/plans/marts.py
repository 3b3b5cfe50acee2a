"""Cross-brand mart tables for dashboards: daily sales by category, and the order in which people take up brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.plans.retail import _CANONICAL_WITH_PRODUCT_SQL, canonical_orders, canonical_orders_wide, identity_link
from sparkwright.session import work_dir
from sparkwright.sources.tables import read_feeds, read_table


def sales_mart(orders_wide: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, revenue and customers per day, brand, store, channel and product category.

    Orders without a listed product fall under 'unknown'; a NULL store is a group of its own.
    """
    categories = catalog.select(F.col("source_sku").alias("product"), F.lower(F.trim("category")).alias("category"))
    return (orders_wide.join(categories, "product", "left")
            .groupBy("event_date", "brand_id", "store_key", "channel", F.coalesce("category", F.lit("unknown")).alias("category"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
                 F.count_distinct("customer_key").alias("customers")))


def brand_journey(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Per person who shops at several brands: the brands in order of first purchase, and the days between.

    ``links`` maps customer_key to person_key; a key without a link is its own person.
    """
    # Adding up per customer key first keeps a busy account to one row per brand in the join.
    per_key = (orders.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "brand_id")
               .agg(F.min("event_date").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("spend")))
    per = (per_key.join(links.select("customer_key", "person_key"), "customer_key", "left")
           .groupBy(F.coalesce("person_key", "customer_key").alias("person_key"), "brand_id")
           .agg(F.min("first").alias("first_order_date"), F.sum("n").alias("orders"),
                F.sum("spend").cast("decimal(38,2)").alias("spend_usd")))
    person = Window.partitionBy("person_key")
    in_order = person.orderBy("first_order_date", "brand_id")
    return (per.withColumn("_brands", F.count(F.lit(1)).over(person))
            .withColumn("step", F.row_number().over(in_order).cast("bigint"))
            .withColumn("previous_brand_id", F.lag("brand_id").over(in_order))
            .withColumn("days_since_previous",
                        F.datediff("first_order_date", F.lag("first_order_date").over(in_order)).cast("bigint"))
            .where("_brands > 1")
            .select("person_key", "brand_id", "step", "first_order_date", "previous_brand_id", "days_since_previous",
                    "orders", "spend_usd"))


def write_mart(mart: DataFrame, path: str) -> DataFrame:
    """Write a mart table, replacing an earlier run's, and read it back."""
    mart.write.mode("overwrite").parquet(path)
    return mart.sparkSession.read.schema(mart.schema).parquet(path)


def retail_sales_mart(spark: SparkSession, src: str) -> DataFrame:
    """The cross-brand sales table behind the daily dashboard."""
    mart = sales_mart(canonical_orders_wide(*read_feeds(spark, src)), read_table(spark, src, "product_catalog"))
    return write_mart(mart, f"{work_dir(spark, 'sales-mart')}/sales")


def retail_cross_brand_journey(spark: SparkSession, src: str) -> DataFrame:
    """Which brand each cross-brand shopper took up first, next and how much later."""
    links = identity_link(read_table(spark, src, "customer_contacts"))
    return write_mart(brand_journey(canonical_orders(*read_feeds(spark, src)), links),
                      f"{work_dir(spark, 'brand-journey')}/journey")


SALES_MART_SQL = f"""
WITH o AS ({_CANONICAL_WITH_PRODUCT_SQL})
SELECT event_date, brand_id, store_key, channel, coalesce(lower(trim(category)), 'unknown') AS category,
       count(*) AS orders, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd, count(DISTINCT customer_key) AS customers
FROM o LEFT JOIN (SELECT source_sku, category FROM product_catalog) ON source_sku = product GROUP BY ALL
"""
