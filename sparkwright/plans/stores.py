"""Brand A store and order analytics: rollups, rankings, moving averages, order statistics.

Brand A's point-of-sale feed repeats rows on re-delivery and repeats an order id on correction.
Queries state which view they use: every row as given, or the latest version of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.aggregates import frequent_keys, hot_key_split_sum
from sparkwright.operators.relational import keep_latest
from sparkwright.plans.retail import canonical_orders
from sparkwright.sources.tables import read_feeds, read_table


def latest_orders(a: DataFrame) -> DataFrame:
    """One row per order_id: the version with the latest ``_ingestion_ts``."""
    return keep_latest(a, ["order_id"], [F.col("_ingestion_ts").desc()])


def revenue_rollup(a: DataFrame) -> DataFrame:
    """Revenue per (channel, store), per channel and in total, with the grouping level."""
    gid = F.grouping_id("channel", "store_id")
    return (a.withColumn("channel", F.upper(F.trim("channel")))
            .rollup("channel", "store_id")
            .agg(gid.alias("_gid"), F.count(F.lit(1)).alias("orders"),
                 F.sum("amount_usd").cast("decimal(38,9)").alias("amount"))
            .select(F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int").alias("level"),
                    "channel", "store_id", "orders", "amount"))


def top_products_per_store(a: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most orders per store (ties by product id)."""
    counts = (latest_orders(a.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()))
              .groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("store_id").orderBy(F.col("orders").desc(), F.col("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("store_id", F.col("rank").cast("int"), "product_id", "orders"))


def store_rank_quartiles(a: DataFrame) -> DataFrame:
    """Stores ranked by revenue: row number, rank, dense rank and quartile.

    The ranking window has no partition key, but it runs over one row per store after the
    (partially aggregated) revenue sum, so its single partition holds only the store list.
    """
    rev = (a.where(F.col("store_id").isNotNull()).groupBy("store_id")
           .agg(F.sum("amount_usd").cast("decimal(38,9)").alias("revenue")))
    w = Window.orderBy(F.col("revenue").desc(), F.col("store_id"))
    return rev.select("store_id", "revenue",
                      F.row_number().over(w).cast("int").alias("row_no"),
                      F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("rnk"),
                      F.dense_rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("dense_rnk"),
                      F.ntile(4).over(w).cast("int").alias("quartile"))


def store_moving_average(a: DataFrame) -> DataFrame:
    """Daily revenue per store with running total and 7-row / 7-calendar-day moving averages."""
    daily = (a.where(F.col("store_id").isNotNull() & F.col("transaction_ts").isNotNull())
             .groupBy("store_id", F.to_date("transaction_ts").alias("day"))
             .agg(F.round(F.sum("amount_usd").cast("double"), 2).alias("revenue")))
    w = Window.partitionBy("store_id").orderBy("day")
    w_days = Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "store_id", "day", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.avg("revenue").over(w.rowsBetween(-6, 0)).alias("avg_7_rows"),
        F.avg("revenue").over(w_days).alias("avg_7_days"))


def customer_first_last_order(a: DataFrame) -> DataFrame:
    """First, second and last order of each customer by (transaction_ts, order_id).

    Each side is a ``row_number() <= k`` filter, which Spark plans with a partial WindowGroupLimit
    before the shuffle, so a house account holding a tenth of all rows is cut to two rows per
    task before any exchange.
    """
    o = latest_orders(a.where(F.col("transaction_ts").isNotNull())).select(
        "cust_id", "order_id", "transaction_ts", "amount_usd")
    asc = Window.partitionBy("cust_id").orderBy(F.col("transaction_ts"), F.col("order_id"))
    desc = Window.partitionBy("cust_id").orderBy(F.col("transaction_ts").desc(), F.col("order_id").desc())
    first2 = o.withColumn("rn", F.row_number().over(asc)).where("rn <= 2").withColumn("side", F.lit("f"))
    last1 = o.withColumn("rn", F.row_number().over(desc)).where("rn <= 1").withColumn("side", F.lit("l"))
    both = first2.unionByName(last1)

    def pick(side: str, rn: int, col: str):
        return F.max(F.when((F.col("side") == side) & (F.col("rn") == rn), F.col(col)))

    return both.groupBy("cust_id").agg(
        pick("f", 1, "order_id").alias("first_order_id"),
        pick("f", 2, "order_id").alias("second_order_id"),
        pick("l", 1, "order_id").alias("last_order_id"),
        pick("f", 1, "amount_usd").alias("first_amount"),
        pick("l", 1, "amount_usd").alias("last_amount"))


def customer_order_totals(a: DataFrame) -> DataFrame:
    """Orders and amount per customer; customers with a large share of all rows are found first and added up apart."""
    return hot_key_split_sum(latest_orders(a), "cust_id", frequent_keys(a, "cust_id"), "orders", "amount_usd", "amount_usd", "order_id")


def orders_above_store_average(a: DataFrame) -> DataFrame:
    """Orders whose amount exceeds their store's mean (latest version of each order).

    The store means are a pre-aggregated side of one row per store, which Spark broadcasts if it is small,
    instead of a window that would put each store's rows in one task.
    """
    o = latest_orders(a.where(F.col("store_id").isNotNull()))
    means = o.groupBy("store_id").agg(F.avg("amount_usd").alias("store_avg_exact"))
    return (o.join(means, "store_id").where(F.col("amount_usd") > F.col("store_avg_exact"))
            .select("order_id", "store_id", "amount_usd", F.col("store_avg_exact").cast("double").alias("store_avg")))


def amount_stats(orders: DataFrame) -> DataFrame:
    """Count, total, mean, population variance and deviation, min and max per brand."""
    x = F.col("amount_usd").cast("double")
    return (orders.groupBy("brand_id")
            .agg(F.count(x).alias("n"), F.sum("amount_usd").cast("double").alias("total"),
                 F.round(F.avg(x), 4).alias("mean"), F.round(F.var_pop(x), 4).alias("variance"),
                 F.round(F.stddev_pop(x), 4).alias("stddev"), F.min(x).alias("min_amount"),
                 F.max(x).alias("max_amount")))


def amount_median(orders: DataFrame) -> DataFrame:
    """Interpolated (continuous) median of amounts per brand and channel.

    ``percentile`` keeps a value → count map per group, merged across tasks, so memory follows
    the number of distinct cent amounts, not the number of rows.
    """
    return (orders.groupBy("brand_id", "channel")
            .agg(F.percentile(F.col("amount_usd").cast("double"), 0.5).alias("median")))


def amount_quantiles(orders: DataFrame, buckets: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Approximate bucket boundaries per brand; the ends are the exact minimum and maximum."""
    x = F.col("amount_usd").cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    g = orders.groupBy("brand_id").agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                                      F.percentile_approx(x, probs, accuracy).alias("mid"))
    return g.select("brand_id", F.concat(F.array("lo"), F.col("mid"), F.array("hi")).alias("q"))


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per brand and day, beside the exact count."""
    # Customers are made distinct first: a distinct count beside the sketch would keep a whole sketch per customer.
    k = orders.where(F.col("customer_key").isNotNull()).select("brand_id", "event_date", "customer_key").distinct()
    return (k.groupBy("brand_id", "event_date")
            .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
                 F.count(F.lit(1)).alias("exact_customers")))


def regional_sales_report(orders: DataFrame, k: int = 20) -> DataFrame:
    """Top stores by revenue across brands (tagged per brand, unioned, ranked)."""
    rev = (orders.where(F.col("store_key").isNotNull()).groupBy("brand_id", "store_key")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd")))
    order = [F.col("revenue_usd").desc(), F.col("brand_id"), F.col("store_key")]
    top = rev.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "brand_id", "store_key", "orders", "revenue_usd")


def orders_unknown_products(a: DataFrame, b: DataFrame, c: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders of every brand whose product id is not in the catalog (NULL products skipped)."""
    rows = (a.select(F.lit("brand_a").alias("brand_id"), F.col("order_id").alias("source_order_id"),
                     F.col("product_id").alias("product"))
            .unionByName(b.select(F.lit("brand_b"), F.col("ord_number"), F.col("sku")).toDF("brand_id", "source_order_id", "product"))
            .unionByName(c.select(F.lit("brand_c"), F.col("transaction_id"), F.col("variant_id")).toDF("brand_id", "source_order_id", "product"))
            .where(F.col("product").isNotNull()))
    skus = catalog.select(F.col("source_sku").alias("product"))
    return (rows.join(skus, "product", "left_anti")
            .groupBy("brand_id", "source_order_id", "product").agg(F.count(F.lit(1)).alias("orders")))


def customers_with_contact(a: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each ordering brand A customer, whether a brand A contact record exists, and its order rows."""
    per = a.groupBy("cust_id").agg(F.count(F.lit(1)).alias("orders"))
    ids = (contacts.where(F.col("brand_id") == "brand_a").select(F.col("source_customer_id").alias("sid"))
           .distinct())
    keyed = per.withColumn("sid", F.col("cust_id").cast("string"))
    with_c = keyed.join(ids, "sid", "left_semi").select("cust_id", F.lit(True).alias("has_contact"), "orders")
    without = keyed.join(ids, "sid", "left_anti").select("cust_id", F.lit(False).alias("has_contact"), "orders")
    return with_c.unionByName(without)


def order_product_enrich(a: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order row with catalog category (title case, 'UNKNOWN' if absent) and list price."""
    from sparkwright.functions.core import title_case_first
    dim = catalog.select(F.col("source_sku").alias("product_id"), title_case_first(F.col("category")).alias("category"), "list_price")
    return (a.join(dim, "product_id", "left")
            .select("order_id", "product_id", "amount_usd",
                    F.coalesce("category", F.lit("UNKNOWN")).alias("category"), "list_price"))


def customer_cogroup(contacts: DataFrame, a: DataFrame) -> DataFrame:
    """Per brand A customer id: its contact ids and emails beside its order count and amount.

    Each side is aggregated to one row per key first (map-side partial aggregation absorbs the
    house account), then the sides are full-joined; a missing side reads as empty or zero.
    """
    c = (contacts.where(F.col("brand_id") == "brand_a")
         .groupBy(F.col("source_customer_id").alias("customer_id"))
         .agg(F.sort_array(F.collect_list("contact_id")).alias("contact_ids"),
              F.sort_array(F.collect_set("email")).alias("emails")))
    o = (a.groupBy(F.col("cust_id").cast("string").alias("customer_id"))
         .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount_usd").cast("decimal(38,9)").alias("order_amount")))
    j = c.join(o, "customer_id", "full")
    return j.select("customer_id",
                    F.coalesce("contact_ids", F.array().cast("array<bigint>")).alias("contact_ids"),
                    F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce("order_amount", F.lit(0).cast("decimal(38,9)")).alias("order_amount"))


def line_items_unnest(c: DataFrame, outer: bool = False) -> DataFrame:
    """One row per web-shop line item with its 0-based position and line total."""
    gen = F.posexplode_outer if outer else F.posexplode
    items = c.select("transaction_id", gen("line_items").alias("pos", "item"))
    if outer:
        items = items.withColumn("pos", F.when(F.col("item").isNotNull(), F.col("pos")))
    return items.select("transaction_id", F.col("pos").cast("int"), F.col("item.variant_id").alias("variant_id"),
                        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"),
                        F.round(F.col("item.quantity") * F.col("item.unit_price"), 2).alias("line_total"))


def line_items_nest(a: DataFrame) -> DataFrame:
    """Brand A orders of each customer and day nested into one sorted array of order structs.

    The nested array is bounded by one customer's orders on one day; the house account's
    per-day array is the largest group and still one day of one account.
    """
    o = latest_orders(a.where(F.col("transaction_ts").isNotNull()))
    return (o.groupBy("cust_id", F.to_date("transaction_ts").alias("day"))
            .agg(F.sort_array(F.collect_list(F.struct("order_id", "product_id", "amount_usd"))).alias("orders"))
            .select("cust_id", "day", F.size("orders").cast("int").alias("n_orders"), "orders"))


# --- entry points -----------------------------------------------------------------------------

def _a(spark, src):
    return read_table(spark, src, "brand_a_orders")


def store_revenue_rollup_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A revenue rollup by channel and store."""
    return revenue_rollup(_a(spark, src))


def top_products_per_store_job(spark: SparkSession, src: str) -> DataFrame:
    """Five best-selling products per brand A store."""
    return top_products_per_store(_a(spark, src))


def store_rank_quartiles_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A stores ranked by revenue with quartiles."""
    return store_rank_quartiles(_a(spark, src))


def store_moving_average_job(spark: SparkSession, src: str) -> DataFrame:
    """Daily store revenue with running total and moving averages."""
    return store_moving_average(_a(spark, src))


def customer_first_last_order_job(spark: SparkSession, src: str) -> DataFrame:
    """First, second and last order per brand A customer."""
    return customer_first_last_order(_a(spark, src))


def customer_order_totals_job(spark: SparkSession, src: str) -> DataFrame:
    """Orders and amount per brand A customer."""
    return customer_order_totals(_a(spark, src))


def orders_above_store_average_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A orders above their store's mean amount."""
    return orders_above_store_average(_a(spark, src))


def order_amount_stats_job(spark: SparkSession, src: str) -> DataFrame:
    """Canonical order amount statistics per brand."""
    return amount_stats(canonical_orders(*read_feeds(spark, src)))


def order_amount_median_job(spark: SparkSession, src: str) -> DataFrame:
    """Median canonical order amount per brand and channel."""
    return amount_median(canonical_orders(*read_feeds(spark, src)))


def order_amount_quantiles_job(spark: SparkSession, src: str) -> DataFrame:
    """Approximate decile boundaries of order amounts per brand."""
    return amount_quantiles(canonical_orders(*read_feeds(spark, src)))


def approx_distinct_customers_job(spark: SparkSession, src: str) -> DataFrame:
    """Sketched and exact distinct customers per brand and day."""
    return approx_distinct_customers(canonical_orders(*read_feeds(spark, src)))


def regional_sales_report_job(spark: SparkSession, src: str) -> DataFrame:
    """Top 20 stores by revenue across brands."""
    return regional_sales_report(canonical_orders(*read_feeds(spark, src)))


def orders_unknown_products_job(spark: SparkSession, src: str) -> DataFrame:
    """Orders of all brands whose product is not in the catalog."""
    return orders_unknown_products(*read_feeds(spark, src), read_table(spark, src, "product_catalog"))


def customers_with_contact_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A customers with and without a contact record."""
    return customers_with_contact(_a(spark, src), read_table(spark, src, "customer_contacts"))


def order_product_enrich_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A orders with catalog category and list price."""
    return order_product_enrich(_a(spark, src), read_table(spark, src, "product_catalog"))


def customer_cogroup_job(spark: SparkSession, src: str) -> DataFrame:
    """Contacts and orders side by side per brand A customer id."""
    return customer_cogroup(read_table(spark, src, "customer_contacts"), _a(spark, src))


def order_line_items_unnest_job(spark: SparkSession, src: str) -> DataFrame:
    """One row per web-shop line item."""
    return line_items_unnest(read_table(spark, src, "brand_c_orders"))


def order_line_items_nest_job(spark: SparkSession, src: str) -> DataFrame:
    """Brand A orders nested per customer and day."""
    return line_items_nest(_a(spark, src))


# --- reference SQL (DuckDB dialect) -------------------------------------------------------------

_LATEST_A = """(SELECT * FROM brand_a_orders {where}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_ts DESC) = 1)"""

REVENUE_ROLLUP_SQL = """
SELECT CAST(CASE grouping_id(channel, store_id) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       channel, store_id, count(*) AS orders, CAST(sum(amount_usd) AS DECIMAL(38,9)) AS amount
FROM (SELECT upper(trim(channel)) AS channel, store_id, amount_usd FROM brand_a_orders)
GROUP BY ROLLUP (channel, store_id)
"""

TOP_PRODUCTS_PER_STORE_SQL = f"""
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, orders FROM (
  SELECT store_id, product_id, count(*) AS orders,
         row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product_id) AS rank
  FROM {_LATEST_A.format(where="WHERE store_id IS NOT NULL AND product_id IS NOT NULL")}
  GROUP BY store_id, product_id
) WHERE rank <= 5
"""

STORE_RANK_QUARTILES_SQL = """
WITH r AS (SELECT store_id, CAST(sum(amount_usd) AS DECIMAL(38,9)) AS revenue FROM brand_a_orders
           WHERE store_id IS NOT NULL GROUP BY 1)
SELECT store_id, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, store_id) AS INTEGER) AS row_no,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS dense_rnk,
       CAST(ntile(4) OVER (ORDER BY revenue DESC, store_id) AS INTEGER) AS quartile
FROM r
"""

STORE_MOVING_AVERAGE_SQL = """
WITH d AS (
  SELECT store_id, CAST(timezone('UTC', transaction_ts) AS DATE) AS day,
         round(CAST(sum(amount_usd) AS DOUBLE), 2) AS revenue
  FROM brand_a_orders WHERE store_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, day, revenue,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7_rows,
       avg(revenue) OVER (PARTITION BY store_id ORDER BY date_diff('day', DATE '1970-01-01', day)
                          RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7_days
FROM d
"""

CUSTOMER_FIRST_LAST_ORDER_SQL = f"""
WITH o AS (SELECT * FROM {_LATEST_A.format(where="WHERE transaction_ts IS NOT NULL")}),
r AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY transaction_ts, order_id) AS a,
                row_number() OVER (PARTITION BY cust_id ORDER BY transaction_ts DESC, order_id DESC) AS z FROM o)
SELECT cust_id, max(order_id) FILTER (WHERE a = 1) AS first_order_id,
       max(order_id) FILTER (WHERE a = 2) AS second_order_id,
       max(order_id) FILTER (WHERE z = 1) AS last_order_id,
       max(amount_usd) FILTER (WHERE a = 1) AS first_amount,
       max(amount_usd) FILTER (WHERE z = 1) AS last_amount
FROM r GROUP BY cust_id
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
SELECT cust_id, count(*) AS orders, sum(amount_usd) AS amount_usd FROM {_LATEST_A.format(where="")} GROUP BY cust_id
"""

ORDERS_ABOVE_STORE_AVERAGE_SQL = f"""
WITH o AS (SELECT * FROM {_LATEST_A.format(where="WHERE store_id IS NOT NULL")}),
m AS (SELECT store_id, avg(amount_usd) AS store_avg FROM o GROUP BY 1)
SELECT order_id, store_id, amount_usd, CAST(store_avg AS DOUBLE) AS store_avg
FROM o JOIN m USING (store_id) WHERE amount_usd > store_avg
"""


def _canonical_sql() -> str:
    from sparkwright.plans.retail import CANONICAL_ORDERS_SQL
    return CANONICAL_ORDERS_SQL


ORDER_AMOUNT_STATS_SQL = f"""
WITH o AS ({_canonical_sql()})
SELECT brand_id, count(*) AS n, CAST(sum(amount_usd) AS DOUBLE) AS total,
       round(avg(CAST(amount_usd AS DOUBLE)), 4) AS mean,
       round(var_pop(CAST(amount_usd AS DOUBLE)), 4) AS variance,
       round(stddev_pop(CAST(amount_usd AS DOUBLE)), 4) AS stddev,
       min(CAST(amount_usd AS DOUBLE)) AS min_amount, max(CAST(amount_usd AS DOUBLE)) AS max_amount
FROM o GROUP BY 1
"""

ORDER_AMOUNT_MEDIAN_SQL = f"""
WITH o AS ({_canonical_sql()})
SELECT brand_id, channel, quantile_cont(CAST(amount_usd AS DOUBLE), 0.5) AS median FROM o GROUP BY 1, 2
"""

REGIONAL_SALES_REPORT_SQL = f"""
WITH o AS ({_canonical_sql()}), r AS (
  SELECT brand_id, store_key, count(*) AS orders, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd
  FROM o WHERE store_key IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, brand_id, store_key) AS INTEGER) AS rank,
       brand_id, store_key, orders, revenue_usd
FROM r ORDER BY revenue_usd DESC, brand_id, store_key LIMIT 20
"""

ORDERS_UNKNOWN_PRODUCTS_SQL = """
WITH r AS (
  SELECT 'brand_a' AS brand_id, order_id AS source_order_id, product_id AS product FROM brand_a_orders
  UNION ALL SELECT 'brand_b', ord_number, sku FROM brand_b_orders
  UNION ALL SELECT 'brand_c', transaction_id, variant_id FROM brand_c_orders
)
SELECT brand_id, source_order_id, product, count(*) AS orders FROM r
WHERE product IS NOT NULL AND product NOT IN (SELECT source_sku FROM product_catalog)
GROUP BY 1, 2, 3
"""

CUSTOMERS_WITH_CONTACT_SQL = """
SELECT cust_id,
       CAST(cust_id AS VARCHAR) IN (SELECT source_customer_id FROM customer_contacts WHERE brand_id = 'brand_a') AS has_contact,
       count(*) AS orders
FROM brand_a_orders GROUP BY cust_id
"""

ORDER_PRODUCT_ENRICH_SQL = """
SELECT o.order_id, o.product_id, o.amount_usd,
       coalesce(upper(substr(trim(p.category), 1, 1)) || lower(substr(trim(p.category), 2)), 'UNKNOWN') AS category,
       p.list_price
FROM brand_a_orders o LEFT JOIN product_catalog p ON o.product_id = p.source_sku
"""

CUSTOMER_COGROUP_SQL = """
WITH c AS (
  SELECT source_customer_id AS customer_id, list_sort(list(contact_id)) AS contact_ids,
         list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)) AS emails
  FROM customer_contacts WHERE brand_id = 'brand_a' GROUP BY 1
), o AS (
  SELECT CAST(cust_id AS VARCHAR) AS customer_id, count(*) AS order_count,
         CAST(sum(amount_usd) AS DECIMAL(38,9)) AS order_amount
  FROM brand_a_orders GROUP BY 1
)
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id,
       coalesce(c.contact_ids, CAST([] AS BIGINT[])) AS contact_ids,
       coalesce(c.emails, CAST([] AS VARCHAR[])) AS emails,
       coalesce(o.order_count, 0) AS order_count,
       coalesce(o.order_amount, CAST(0 AS DECIMAL(38,9))) AS order_amount
FROM c FULL JOIN o ON c.customer_id = o.customer_id
"""

ORDER_LINE_ITEMS_UNNEST_SQL = """
SELECT transaction_id, CAST(pos - 1 AS INTEGER) AS pos, item.variant_id AS variant_id, item.quantity AS quantity,
       item.unit_price AS unit_price, round(item.quantity * item.unit_price, 2) AS line_total
FROM (SELECT transaction_id, unnest(line_items) AS item, generate_subscripts(line_items, 1) AS pos
      FROM brand_c_orders)
"""

ORDER_LINE_ITEMS_NEST_SQL = f"""
SELECT cust_id, CAST(timezone('UTC', transaction_ts) AS DATE) AS day, CAST(count(*) AS INTEGER) AS n_orders,
       list(struct_pack(order_id := order_id, product_id := product_id, amount_usd := amount_usd) ORDER BY order_id) AS orders
FROM {_LATEST_A.format(where="WHERE transaction_ts IS NOT NULL")}
GROUP BY 1, 2
"""
