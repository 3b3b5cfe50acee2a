"""Retail group pipeline: three brand order feeds → canonical orders → customer marts.

Brand A is a point-of-sale feed, brand B ERP daily extracts, brand C web-shop webhooks. Each feed
is deduplicated to its latest load, normalised to one canonical order shape (hashed keys, USD
amounts in exact cents), and unioned. Marts aggregate the canonical table. All steps are lazy
DataFrame transformations, so one Spark plan covers feeds → mart; the ``run_*`` jobs write the
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.core import (clean_channel, converted, discounted, hash_key, money, packed,
                                        title_case_first, unpacked, utc_date)
from sparkwright.operators.graph import connected_components
from sparkwright.operators.relational import keep_latest
from sparkwright.operators.tables import in_partitions, write_partitions
from sparkwright.session import stored, work_dir
from sparkwright.sources.tables import read_feeds, read_table

PIPELINE_VERSION = "v1.0"
AS_OF = dt.date(2024, 4, 1)

CANONICAL_COLUMNS = ["order_key", "customer_key", "brand_id", "store_key", "channel", "event_date",
                     "event_ts", "amount_usd", "source_order_id", "_ingestion_ts", "_pipeline_version"]

# Exchange rates to USD by brand and currency (exact text match); any other currency counts as USD.
BRAND_B_RATES = {"CAD": "0.74"}
BRAND_C_RATES = {"GBP": "1.27", "AUD": "0.65"}


def _rate(currency: Column, rates: dict[str, str]) -> Column:
    expr = F.lit(1).cast("decimal(10,4)")
    for code, rate in rates.items():
        expr = F.when(currency == F.lit(code), F.lit(rate).cast("decimal(10,4)")).otherwise(expr)
    return expr


# --- normalisation per feed -------------------------------------------------------------------

def normalize_brand_a(a: DataFrame) -> DataFrame:
    """Brand A: latest `_ingestion_ts` per order_id; amount after discount."""
    latest = keep_latest(a, ["order_id"], [F.col("_ingestion_ts").desc_nulls_last()])
    return latest.select(
        hash_key("brand_a", F.col("order_id")).alias("order_key"),
        hash_key("brand_a", F.col("cust_id").cast("string")).alias("customer_key"),
        F.lit("brand_a").alias("brand_id"),
        F.col("store_id").alias("store_key"),
        clean_channel(F.col("channel")).alias("channel"),
        utc_date(F.col("transaction_ts")).alias("event_date"),
        F.col("transaction_ts").alias("event_ts"),
        discounted(F.col("amount_usd"), F.col("discount_pct")).alias("amount_usd"),
        F.col("order_id").alias("source_order_id"),
        F.col("_ingestion_ts").alias("_ingestion_ts"),
        F.col("product_id").alias("product"),
        F.col("amount_usd").alias("raw_amount"),
    )


def normalize_brand_b(b: DataFrame) -> DataFrame:
    """Brand B: latest `_batch_date` per ord_number; net amount converted (CAD 0.74)."""
    latest = keep_latest(b, ["ord_number"], [F.col("_batch_date").desc_nulls_last()])
    return latest.select(
        hash_key("brand_b", F.col("ord_number")).alias("order_key"),
        hash_key("brand_b", F.col("customer_uuid")).alias("customer_key"),
        F.lit("brand_b").alias("brand_id"),
        F.col("location_code").alias("store_key"),
        F.lit("PHYSICAL").alias("channel"),
        F.col("txn_date").alias("event_date"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        converted(F.col("net_amount"), _rate(F.col("currency_code"), BRAND_B_RATES)).alias("amount_usd"),
        F.col("ord_number").alias("source_order_id"),
        F.col("_batch_date").cast("timestamp").alias("_ingestion_ts"),
        F.col("sku").alias("product"),
        F.col("net_amount").alias("raw_amount"),
    )


def normalize_brand_c(c: DataFrame) -> DataFrame:
    """Brand C: latest `_webhook_ts` per transaction_id; subtotal converted; guests keep a NULL key."""
    latest = keep_latest(c, ["transaction_id"], [F.col("_webhook_ts").desc_nulls_last()])
    return latest.select(
        hash_key("brand_c", F.col("transaction_id")).alias("order_key"),
        hash_key("brand_c", F.col("loyalty_number")).alias("customer_key"),
        F.lit("brand_c").alias("brand_id"),
        F.col("shop_id").alias("store_key"),
        F.lit("DIGITAL").alias("channel"),
        utc_date(F.col("created_at")).alias("event_date"),
        F.col("created_at").alias("event_ts"),
        converted(F.col("subtotal_price"), _rate(F.col("currency"), BRAND_C_RATES)).alias("amount_usd"),
        F.col("transaction_id").alias("source_order_id"),
        F.col("_webhook_ts").alias("_ingestion_ts"),
        F.col("variant_id").alias("product"),
        F.col("subtotal_price").alias("raw_amount"),
    )


def normalized_feeds(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """All three feeds normalised and unioned, before quarantine (carries product and raw amount)."""
    return (normalize_brand_a(a).unionByName(normalize_brand_b(b)).unionByName(normalize_brand_c(c))
            .withColumn("_pipeline_version", F.lit(PIPELINE_VERSION)))


def _quarantine_reason() -> Column:
    return (F.when(F.col("event_date").isNull(), F.lit("missing event_date"))
            .when(F.col("amount_usd").isNull(), F.lit("missing amount")))


def canonical_orders_wide(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Canonical orders plus the source product id (used by category and catalog joins)."""
    return normalized_feeds(a, b, c).where(_quarantine_reason().isNull())


def canonical_orders(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """One row per order_key: hashed keys, USD cents, lineage; rows lacking date or amount excluded."""
    return canonical_orders_wide(a, b, c).select(*CANONICAL_COLUMNS)


def canonical_customers(orders: DataFrame) -> DataFrame:
    """One row per known (customer_key, brand_id) with first order date and a sample order."""
    return (orders.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key", "brand_id")
            .agg(F.min("source_order_id").alias("sample_source_order"),
                 F.min("event_date").alias("created_date"))
            .select("customer_key", "brand_id", "sample_source_order",
                    F.lit("deterministic").alias("identity_method"), "created_date",
                    F.current_timestamp().alias("updated_ts"),
                    F.lit(None).cast("string").alias("email_hash"),
                    F.lit(None).cast("string").alias("country_code"),
                    F.lit(None).cast("string").alias("postal_code")))


def canonical_products(catalog: DataFrame) -> DataFrame:
    """Product dimension keyed by hash(brand|sku); products sharing a GTIN share a cross-brand key."""
    return catalog.select(
        hash_key(F.col("brand_id"), F.col("source_sku")).alias("product_key"),
        "brand_id", "source_sku", "name",
        title_case_first(F.col("category")).alias("category"),
        F.trim(F.col("subcategory")).alias("subcategory"),
        hash_key("gtin", F.col("gtin")).alias("cross_brand_product_key"),
        utc_date(F.col("updated_ts")).alias("created_date"),
    )


# --- customer marts ---------------------------------------------------------------------------

def _per_customer_brand(orders: DataFrame) -> DataFrame:
    # Partial (map-side) aggregation runs before the shuffle, so a hot customer key such as a
    # walk-in house account is pre-combined on every task and never lands as raw rows in one task.
    # Canonical orders hold one row per order_key, so counting rows counts distinct orders without
    # the extra shuffle of a distinct aggregate.
    return (orders.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key", "brand_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("total_spend_usd"),
                 F.min("event_date").alias("first_order_date"),
                 F.max("event_date").alias("last_order_date")))


def customer_360(orders: DataFrame) -> DataFrame:
    """Per customer and brand: orders, spend, first/last date, brands shopped by the same key."""
    per = _per_customer_brand(orders)
    # At most one row per (key, brand) reaches this window, so partitions stay small.
    brands = F.size(F.collect_set("brand_id").over(Window.partitionBy("customer_key"))).cast("bigint")
    return (per.withColumn("total_brands_shopped", brands)
            .select("customer_key", "brand_id", "total_orders", "total_spend_usd", "first_order_date",
                    "last_order_date", (F.col("total_brands_shopped") > 1).alias("cross_brand_flag"),
                    "total_brands_shopped", F.current_timestamp().alias("_mart_refreshed_ts")))


def customer_360_linked(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Customer 360 where brands are counted per linked person (``links``: customer_key, person_key)."""
    per = _per_customer_brand(orders)
    person = (per.join(links.select("customer_key", "person_key"), "customer_key", "left")
              .withColumn("person_key", F.coalesce("person_key", "customer_key")))
    brands = F.size(F.collect_set("brand_id").over(Window.partitionBy("person_key"))).cast("bigint")
    return (person.withColumn("total_brands_shopped", brands)
            .select("customer_key", "brand_id", "person_key", "total_orders", "total_spend_usd",
                    "first_order_date", "last_order_date",
                    (F.col("total_brands_shopped") > 1).alias("cross_brand_flag"), "total_brands_shopped"))


def brand_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue, distinct customers and guest orders per brand (post-load check)."""
    return (orders.groupBy("brand_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
                 F.count_distinct("customer_key").alias("customers"),
                 F.count_if(F.col("customer_key").isNull()).alias("guest_orders")))


def spend_bands(mart: DataFrame) -> DataFrame:
    """Customers and spend by cross-brand flag and spend band (<100, 100-499, 500-999, 1000+)."""
    s = F.col("total_spend_usd")
    band = (F.when(s < 100, "<100").when(s < 500, "100-499").when(s < 1000, "500-999")
            .otherwise("1000+"))
    return (mart.withColumn("band", band).groupBy("cross_brand_flag", "band")
            .agg(F.count_distinct("customer_key").alias("customers"),
                 F.sum("total_spend_usd").cast("decimal(38,2)").alias("total_spend_usd")))


def weekly_sales(orders: DataFrame, as_of: dt.date | None = AS_OF, days: int = 90) -> DataFrame:
    """Distinct orders and revenue per Monday week and brand; ``as_of=None`` keeps all weeks."""
    src = orders
    if as_of is not None:
        start = as_of - dt.timedelta(days=days)
        src = src.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(as_of)))
    return (src.withColumn("week_start", F.trunc("event_date", "week"))
            .groupBy("week_start", "brand_id")
            .agg(F.count(F.lit(1)).alias("orders"),  # one canonical row per order_key
                 F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd")))


def rfm(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value per customer and brand."""
    return (orders.where(F.col("customer_key").isNotNull() & (F.col("event_date") < F.lit(as_of)))
            .groupBy("customer_key", "brand_id")
            .agg(F.datediff(F.lit(as_of), F.max("event_date")).cast("int").alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"),  # one canonical row per order_key
                 F.sum("amount_usd").cast("decimal(38,2)").alias("monetary_usd")))


def category_affinity(orders_wide: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each customer's share of spend per product category (lower-cased; 'unknown' if unlisted)."""
    cats = catalog.select(F.col("source_sku").alias("product"), F.lower(F.trim("category")).alias("category"))
    spend = (orders_wide.where(F.col("customer_key").isNotNull())
             .join(cats, "product", "left")
             .withColumn("category", F.coalesce("category", F.lit("unknown")))
             .groupBy("customer_key", "category")
             .agg(F.sum("amount_usd").cast("decimal(38,2)").alias("spend_usd")))
    total = F.sum("spend_usd").over(Window.partitionBy("customer_key"))
    return spend.withColumn("share", F.try_divide(F.col("spend_usd").cast("double"), total.cast("double")))


# --- change log: apply, as-of, restore, merge --------------------------------------------------

CHANGE_COLUMNS = ["brand_id", "source_order_id", "op", "change_seq", "changed_ts", "amount_usd", "order_status"]


def apply_changes(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Current state per (brand_id, source_order_id) from an insert/update/delete log.

    Repeated deliveries of one change count once; the highest change_seq wins (two different
    changes sharing a sequence: the later changed_ts wins); a final DELETE removes the key. ``as_of`` replays only changes with changed_ts ≤ as_of.
    """
    src = changes if as_of is None else changes.where(F.col("changed_ts") <= F.lit(as_of))
    latest = keep_latest(src.select(*CHANGE_COLUMNS), ["brand_id", "source_order_id"],
                         [F.col("change_seq").desc(), F.col("changed_ts").desc(), F.col("op"),
                          F.col("amount_usd").desc_nulls_last(), F.col("order_status")])
    return latest.where(F.col("op") != "DELETE")


def deleted_since(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders present at ``as_of`` that are deleted now, for restoring."""
    now = apply_changes(changes).select("brand_id", "source_order_id")
    return apply_changes(changes, as_of).join(now, ["brand_id", "source_order_id"], "left_anti")


def conflicting_changes(changes: DataFrame) -> DataFrame:
    """Keys and sequences delivered with two different contents (ignoring change_id)."""
    body = [c for c in CHANGE_COLUMNS if c != "change_seq"]
    return (changes.groupBy("brand_id", "source_order_id", "change_seq")
            .agg(F.count_distinct(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                              for c in body])).alias("versions"))
            .where("versions > 1"))


MERGED_COLUMNS = ["order_key", "customer_key", "brand_id", "event_date", "amount_usd", "source_order_id"]


def latest_amounts(changes: DataFrame, on_conflict: str = "reject") -> DataFrame:
    """The latest INSERT or UPDATE amount per order key, in cents.

    When the log holds two different rows for one key and sequence, ``on_conflict='reject'`` raises;
    ``'latest'`` lets the later ``changed_ts``, then the highest ``change_id``, win.
    """
    src = changes.where(F.col("op").isin("INSERT", "UPDATE") & F.col("amount_usd").isNotNull())
    if on_conflict == "reject" and not conflicting_changes(src).isEmpty():
        raise ValueError("merge source holds two different rows for one key and sequence")
    if on_conflict not in ("reject", "latest"):
        raise ValueError(f"unknown conflict policy {on_conflict!r}")
    src = src.withColumn("order_key", hash_key(F.col("brand_id"), F.col("source_order_id")))
    src = keep_latest(src, ["order_key"], [F.col("change_seq").desc(), F.col("changed_ts").desc(), F.col("change_id").desc()])
    return src.select("order_key", F.col("brand_id").alias("s_brand"),
                      F.col("source_order_id").alias("s_source"), money(F.col("amount_usd")).alias("s_amount"))


def upsert_amounts(target: DataFrame, amounts: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Canonical orders with :func:`latest_amounts` merged in by order key.

    Matched rows take the new amount; unmatched ones are inserted with brand, amount and source id. Orders whose
    ``order_key`` is among ``deleted``, once each, are left out.
    Merging the same amounts twice gives the same table.
    """
    orders = target.select(*MERGED_COLUMNS).withColumns({c: packed(F.col(c)) for c in ("order_key", "customer_key")})
    gone = F.lit(False)
    if deleted is not None:  # joined to the amounts first, so that the orders are shuffled once
        amounts = amounts.join(deleted.select("order_key", F.lit(True).alias("s_deleted")), "order_key", "full")
        gone = F.coalesce("s_deleted", gone)
    return (orders.join(amounts.withColumn("order_key", packed(F.col("order_key"))), "order_key", "full").where(~gone)
            .select(unpacked(F.col("order_key")).alias("order_key"), unpacked(F.col("customer_key")).alias("customer_key"),
                    F.coalesce("brand_id", "s_brand").alias("brand_id"), "event_date",
                    F.coalesce("s_amount", "amount_usd").cast("decimal(38,2)").alias("amount_usd"),
                    F.coalesce("source_order_id", "s_source").alias("source_order_id")))


def merge_changes(target: DataFrame, changes: DataFrame, on_conflict: str = "reject") -> DataFrame:
    """Upsert the latest amounts of a change log into canonical orders (see :func:`latest_amounts`)."""
    return upsert_amounts(target, latest_amounts(changes, on_conflict))


def merge_into_table(spark: SparkSession, path: str, changes: DataFrame, on_conflict: str = "reject") -> None:
    """Merge a change log into the stored order table, rewriting only dates that hold changed orders.

    The table is partitioned by ``event_date``; orders known only from the log go to its NULL partition.
    """
    table = spark.read.parquet(path)
    amounts = stored(latest_amounts(changes, on_conflict), "merge-amounts")
    # Dates of the matched orders; an amount without an order gives NULL, the partition it goes to.
    key = packed(F.col("order_key")).alias("key")
    touched = [r[0] for r in amounts.select(key).join(table.select(key, "event_date"), "key", "left")
               .select("event_date").distinct().collect()]
    if touched:  # an upsert leaves no partition empty
        write_partitions(path, "event_date", upsert_amounts(table.where(in_partitions("event_date", touched)), amounts))


# --- reconciliation ---------------------------------------------------------------------------

def feed_reconcile(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Raw rows, distinct ids, canonical rows, quarantined and duplicates per brand."""
    raw = (a.select(F.lit("brand_a").alias("brand_id"), F.col("order_id").alias("sid"))
           .unionByName(b.select(F.lit("brand_b").alias("brand_id"), F.col("ord_number").alias("sid")))
           .unionByName(c.select(F.lit("brand_c").alias("brand_id"), F.col("transaction_id").alias("sid")))
           .groupBy("brand_id")
           .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("sid").alias("raw_ids")))
    kept = (normalized_feeds(a, b, c)
            .groupBy("brand_id")
            .agg(F.count_if(_quarantine_reason().isNull()).alias("canonical_rows"),
                 F.sum("raw_amount").cast("decimal(38,9)").alias("raw_amount")))
    return (raw.join(kept, "brand_id", "left")
            .select("brand_id", "raw_rows", "raw_ids", "canonical_rows",
                    (F.col("raw_ids") - F.col("canonical_rows")).alias("quarantined"),
                    (F.col("raw_rows") - F.col("raw_ids")).alias("duplicate_rows"), "raw_amount",
                    (F.col("canonical_rows") + (F.col("raw_ids") - F.col("canonical_rows"))
                     == F.col("raw_ids")).alias("matches")))


# --- identity linking -------------------------------------------------------------------------

MAX_KEYS_PER_IDENTIFIER = 3


def contact_identifiers(contacts: DataFrame, max_keys: int = MAX_KEYS_PER_IDENTIFIER) -> DataFrame:
    """(customer_key, identifier) edges from normalised emails and 10-digit phones.

    Identifiers held by more than ``max_keys`` customer keys (placeholders such as a shared
    no-email address or an all-zero phone) are dropped, so one placeholder cannot merge thousands.
    """
    ck = hash_key(F.col("brand_id"), F.col("source_customer_id"))
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    ids = contacts.select(ck.alias("customer_key"), F.explode(F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(phone) == 10, F.concat(F.lit("phone:"), phone)))).alias("identifier"))
    ids = ids.where(F.col("identifier").isNotNull()).distinct()
    shared = ids.groupBy("identifier").agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") <= max_keys)
    return ids.join(shared.select("identifier"), "identifier", "left_semi")


def identity_link(contacts: DataFrame, max_keys: int = MAX_KEYS_PER_IDENTIFIER) -> DataFrame:
    """One row per contact customer key with its person (smallest key of its component) and size."""
    keys = (contacts.select(hash_key(F.col("brand_id"), F.col("source_customer_id")).alias("customer_key"),
                            "brand_id").distinct())
    held = contact_identifiers(contacts, max_keys)
    links = held.join(held.groupBy("identifier").agg(F.min("customer_key").alias("first_key")), "identifier")
    persons = connected_components(links, "customer_key", "first_key")
    labelled = keys.join(persons, F.col("customer_key") == F.col("node"), "left").select(
        "customer_key", "brand_id", F.coalesce("component", "customer_key").alias("person_key"))
    sizes = labelled.groupBy("person_key").agg(F.count_distinct("customer_key").alias("person_size"))
    return labelled.join(sizes, "person_key").select("customer_key", "brand_id", "person_key", "person_size")


def write_identity_links(contacts: DataFrame, path: str) -> None:
    """Write the link table (customer key to person) for joins by later jobs."""
    identity_link(contacts).write.mode("overwrite").parquet(path)


def weekly_trend(weekly: DataFrame, origin: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Least-squares line of weekly revenue on week number per brand, with its R²."""
    x = (F.datediff("week_start", F.lit(origin)) / 7.0)
    y = F.col("revenue_usd").cast("double")
    pts = weekly.select("brand_id", x.alias("x"), y.alias("y"))
    return (pts.groupBy("brand_id")
            .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"))
            .select("brand_id", "n", F.when(F.col("n") >= 2, F.col("slope")).alias("slope"),
                    F.when(F.col("n") >= 2, F.col("intercept")).alias("intercept"), "r2"))


# --- batch job: orders → customers → mart ------------------------------------------------------

def run_retail_batch(spark: SparkSession, src: str, warehouse: str) -> dict[str, str]:
    """Rebuild canonical orders, quarantine, canonical customers, products and the customer 360
    mart under ``warehouse``, in that order; every table is replaced on rerun.

    The feeds are normalised once and stored. Orders are written partitioned by event_date, each
    date in files of even size, and read back for the customers and the mart.
    """
    rows = stored(normalized_feeds(*read_feeds(spark, src)).withColumn("reason", _quarantine_reason()), "normalized-feeds")
    paths = {name: f"{warehouse.rstrip('/')}/{name}" for name in
             ("canonical_orders", "quarantine", "canonical_customers", "canonical_products", "customer_360")}
    (rows.where("reason IS NULL").select(*CANONICAL_COLUMNS).hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(paths["canonical_orders"]))
    rows.where("reason IS NOT NULL").select(*CANONICAL_COLUMNS, "reason").write.mode("overwrite").parquet(paths["quarantine"])
    orders = spark.read.parquet(paths["canonical_orders"])
    canonical_customers(orders).write.mode("overwrite").parquet(paths["canonical_customers"])
    canonical_products(read_table(spark, src, "product_catalog")).write.mode("overwrite").parquet(paths["canonical_products"])
    customer_360(orders).write.mode("overwrite").parquet(paths["customer_360"])
    return paths


# --- entry points over a folder of raw tables -------------------------------------------------

def _feeds(spark: SparkSession, src: str):
    return read_feeds(spark, src)


def retail_canonical_orders(spark: SparkSession, src: str) -> DataFrame:
    """Canonical orders of the three feeds in a folder of raw tables."""
    return canonical_orders(*_feeds(spark, src))


def retail_canonical_customers(spark: SparkSession, src: str) -> DataFrame:
    """Canonical customers derived from the canonical orders."""
    return canonical_customers(canonical_orders(*_feeds(spark, src)))


def retail_canonical_products(spark: SparkSession, src: str) -> DataFrame:
    """Canonical product dimension of the catalog."""
    return canonical_products(read_table(spark, src, "product_catalog"))


def retail_customer_360(spark: SparkSession, src: str) -> DataFrame:
    """Flagship mart: per customer and brand orders, spend, dates and brands shopped."""
    return customer_360(canonical_orders(*_feeds(spark, src)))


def retail_brand_revenue(spark: SparkSession, src: str) -> DataFrame:
    """Orders, revenue, customers and guest orders per brand."""
    return brand_revenue(canonical_orders(*_feeds(spark, src)))


def retail_spend_bands(spark: SparkSession, src: str) -> DataFrame:
    """Customers and spend by cross-brand flag and spend band."""
    return spend_bands(retail_customer_360(spark, src))


def retail_weekly_sales(spark: SparkSession, src: str) -> DataFrame:
    """Weekly orders and revenue per brand over the 90 days before the default as-of date."""
    return weekly_sales(canonical_orders(*_feeds(spark, src)))


def retail_rfm(spark: SparkSession, src: str) -> DataFrame:
    """Recency, frequency and monetary value per customer and brand."""
    return rfm(canonical_orders(*_feeds(spark, src)))


def retail_category_affinity(spark: SparkSession, src: str) -> DataFrame:
    """Each customer's share of spend per product category."""
    return category_affinity(canonical_orders_wide(*_feeds(spark, src)),
                             read_table(spark, src, "product_catalog"))


def retail_change_apply(spark: SparkSession, src: str) -> DataFrame:
    """Current state of every changed order from the change log."""
    return apply_changes(read_table(spark, src, "order_changes"))


RESTORE_AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)


def retail_orders_as_of(spark: SparkSession, src: str) -> DataFrame:
    """State of changed orders at the default past instant."""
    return apply_changes(read_table(spark, src, "order_changes"), RESTORE_AS_OF)


def retail_deleted_order_restore(spark: SparkSession, src: str) -> DataFrame:
    """Orders alive at the default past instant but deleted now."""
    return deleted_since(read_table(spark, src, "order_changes"), RESTORE_AS_OF)


def retail_order_merge(spark: SparkSession, src: str) -> DataFrame:
    """The stored canonical orders with the latest change-log amounts merged in.

    The given change log repeats sequences with different contents; the later change wins.
    """
    path = f"{work_dir(spark, 'order-merge')}/orders"
    write_partitions(path, "event_date", canonical_orders(*_feeds(spark, src)).select(*MERGED_COLUMNS))
    merge_into_table(spark, path, read_table(spark, src, "order_changes"), on_conflict="latest")
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def retail_feed_reconcile(spark: SparkSession, src: str) -> DataFrame:
    """Raw feeds reconciled with the canonical order table per brand."""
    return feed_reconcile(*_feeds(spark, src))


def retail_identity_link(spark: SparkSession, src: str) -> DataFrame:
    """Person key and size per contact customer key, from the link table that later jobs join."""
    path = work_dir(spark, "identity-links")
    write_identity_links(read_table(spark, src, "customer_contacts"), path)
    return spark.read.parquet(path)


def retail_customer_360_linked(spark: SparkSession, src: str) -> DataFrame:
    """Customer 360 with brands counted per linked person."""
    links = identity_link(read_table(spark, src, "customer_contacts"))
    return customer_360_linked(canonical_orders(*_feeds(spark, src)), links)


def brand_revenue_trend(spark: SparkSession, src: str) -> DataFrame:
    """Least-squares weekly revenue trend per brand."""
    return weekly_trend(weekly_sales(canonical_orders(*_feeds(spark, src))))


def brand_weekly_change(spark: SparkSession, src: str) -> DataFrame:
    """Week-over-week revenue change per brand with the neighbouring weeks' revenue."""
    w = Window.partitionBy("brand_id").orderBy("week_start")
    weekly = weekly_sales(canonical_orders(*_feeds(spark, src)), as_of=None)
    prev = F.lag("revenue_usd").over(w)
    nxt = F.lead("revenue_usd").over(w)
    return (weekly.select("brand_id", "week_start", "revenue_usd", prev.alias("prev_revenue"), nxt.alias("next_revenue"))
            .withColumn("change", F.coalesce(F.col("revenue_usd") - F.col("prev_revenue"), F.col("revenue_usd"))
                        .cast("decimal(38,2)"))
            .withColumn("pct_change", F.when(F.col("prev_revenue") != 0,
                                             F.round(F.col("change").cast("double") / F.col("prev_revenue").cast("double") * 100, 2))))


# --- reference SQL (DuckDB dialect) used by the tests to check the jobs above ---------------------

CANONICAL_ORDERS_SQL = """
WITH a AS (
  SELECT * FROM brand_a_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_ts DESC) = 1
), b AS (
  SELECT * FROM brand_b_orders
  QUALIFY row_number() OVER (PARTITION BY ord_number ORDER BY _batch_date DESC) = 1
), c AS (
  SELECT * FROM brand_c_orders
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _webhook_ts DESC) = 1
), u AS (
  SELECT sha256('brand_a|' || order_id) AS order_key,
         sha256('brand_a|' || CAST(cust_id AS VARCHAR)) AS customer_key,
         'brand_a' AS brand_id, store_id AS store_key,
         CASE WHEN upper(trim(channel)) IN ('PHYSICAL', 'DIGITAL') THEN upper(trim(channel)) ELSE 'UNKNOWN' END AS channel,
         CAST(timezone('UTC', transaction_ts) AS DATE) AS event_date,
         transaction_ts AS event_ts,
         CAST(round(CAST(amount_usd AS DECIMAL(28,2))
               * CAST(1 - coalesce(CAST(discount_pct AS DECIMAL(9,4)), 0) AS DECIMAL(10,4)), 2) AS DECIMAL(38,2)) AS amount_usd,
         order_id AS source_order_id, _ingestion_ts
  FROM a
  UNION ALL
  SELECT sha256('brand_b|' || ord_number), sha256('brand_b|' || customer_uuid), 'brand_b', location_code,
         'PHYSICAL', txn_date, CAST(NULL AS TIMESTAMPTZ),
         CAST(round(CAST(net_amount AS DECIMAL(28,2))
               * CAST(CASE WHEN currency_code = 'CAD' THEN 0.74 ELSE 1 END AS DECIMAL(10,4)), 2) AS DECIMAL(38,2)),
         ord_number, CAST(_batch_date AS TIMESTAMPTZ)
  FROM b
  UNION ALL
  SELECT sha256('brand_c|' || transaction_id), sha256('brand_c|' || loyalty_number), 'brand_c', shop_id,
         'DIGITAL', CAST(timezone('UTC', created_at) AS DATE), created_at,
         CAST(round(CAST(subtotal_price AS DECIMAL(28,2))
               * CAST(CASE currency WHEN 'GBP' THEN 1.27 WHEN 'AUD' THEN 0.65 ELSE 1 END AS DECIMAL(10,4)), 2) AS DECIMAL(38,2)),
         transaction_id, _webhook_ts
  FROM c
)
SELECT *, 'v1.0' AS _pipeline_version FROM u
WHERE event_date IS NOT NULL AND amount_usd IS NOT NULL
"""

CUSTOMER_360_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL}), p AS (
  SELECT customer_key, brand_id, count(DISTINCT order_key) AS total_orders,
         CAST(sum(amount_usd) AS DECIMAL(38,2)) AS total_spend_usd,
         min(event_date) AS first_order_date, max(event_date) AS last_order_date
  FROM o WHERE customer_key IS NOT NULL GROUP BY 1, 2
), k AS (SELECT customer_key, count(DISTINCT brand_id) AS nb FROM p GROUP BY 1)
SELECT p.customer_key, p.brand_id, total_orders, total_spend_usd, first_order_date, last_order_date,
       nb > 1 AS cross_brand_flag, nb AS total_brands_shopped, current_timestamp AS _mart_refreshed_ts
FROM p JOIN k USING (customer_key)
"""

CANONICAL_CUSTOMERS_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL})
SELECT customer_key, brand_id, min(source_order_id) AS sample_source_order,
       'deterministic' AS identity_method, min(event_date) AS created_date,
       current_timestamp AS updated_ts, CAST(NULL AS VARCHAR) AS email_hash,
       CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS postal_code
FROM o WHERE customer_key IS NOT NULL GROUP BY 1, 2
"""

CANONICAL_PRODUCTS_SQL = """
SELECT sha256(brand_id || '|' || source_sku) AS product_key, brand_id, source_sku, name,
       upper(substr(trim(category), 1, 1)) || lower(substr(trim(category), 2)) AS category,
       trim(subcategory) AS subcategory,
       sha256('gtin|' || gtin) AS cross_brand_product_key,
       CAST(timezone('UTC', updated_ts) AS DATE) AS created_date
FROM product_catalog
"""

BRAND_REVENUE_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL})
SELECT brand_id, count(*) AS orders, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd,
       count(DISTINCT customer_key) AS customers, count(*) FILTER (WHERE customer_key IS NULL) AS guest_orders
FROM o GROUP BY 1
"""

SPEND_BANDS_SQL = f"""
WITH m AS ({CUSTOMER_360_SQL})
SELECT cross_brand_flag,
       CASE WHEN total_spend_usd < 100 THEN '<100' WHEN total_spend_usd < 500 THEN '100-499'
            WHEN total_spend_usd < 1000 THEN '500-999' ELSE '1000+' END AS band,
       count(DISTINCT customer_key) AS customers, CAST(sum(total_spend_usd) AS DECIMAL(38,2)) AS total_spend_usd
FROM m GROUP BY 1, 2
"""

WEEKLY_SALES_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL})
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, brand_id,
       count(DISTINCT order_key) AS orders, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd
FROM o WHERE event_date >= DATE '2024-04-01' - INTERVAL 90 DAY AND event_date < DATE '2024-04-01'
GROUP BY 1, 2
"""

RFM_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL})
SELECT customer_key, brand_id, CAST(DATE '2024-04-01' - max(event_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_key) AS frequency, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS monetary_usd
FROM o WHERE customer_key IS NOT NULL AND event_date < DATE '2024-04-01' GROUP BY 1, 2
"""

_CANONICAL_WITH_PRODUCT_SQL = CANONICAL_ORDERS_SQL.replace(
    "order_id AS source_order_id, _ingestion_ts\n  FROM a",
    "order_id AS source_order_id, _ingestion_ts, product_id AS product\n  FROM a").replace(
    "ord_number, CAST(_batch_date AS TIMESTAMPTZ)\n  FROM b",
    "ord_number, CAST(_batch_date AS TIMESTAMPTZ), sku\n  FROM b").replace(
    "transaction_id, _webhook_ts\n  FROM c", "transaction_id, _webhook_ts, variant_id\n  FROM c")

CATEGORY_AFFINITY_SQL = f"""
WITH o AS ({_CANONICAL_WITH_PRODUCT_SQL}), s AS (
  SELECT customer_key, coalesce(lower(trim(p.category)), 'unknown') AS category,
         CAST(sum(amount_usd) AS DECIMAL(38,2)) AS spend_usd
  FROM o LEFT JOIN product_catalog p ON o.product = p.source_sku
  WHERE customer_key IS NOT NULL GROUP BY 1, 2
)
SELECT customer_key, category, spend_usd,
       CAST(spend_usd AS DOUBLE) / nullif(CAST(sum(spend_usd) OVER (PARTITION BY customer_key) AS DOUBLE), 0) AS share
FROM s
"""

CHANGE_APPLY_SQL = """
SELECT brand_id, source_order_id, op, change_seq, changed_ts, amount_usd, order_status FROM (
  SELECT DISTINCT brand_id, source_order_id, op, change_seq, changed_ts, amount_usd, order_status FROM order_changes
) QUALIFY row_number() OVER (PARTITION BY brand_id, source_order_id ORDER BY change_seq DESC, changed_ts DESC, op, amount_usd DESC NULLS LAST, order_status) = 1 AND op <> 'DELETE'
"""

ORDERS_AS_OF_SQL = """
SELECT brand_id, source_order_id, op, change_seq, changed_ts, amount_usd, order_status FROM (
  SELECT DISTINCT brand_id, source_order_id, op, change_seq, changed_ts, amount_usd, order_status FROM order_changes
  WHERE changed_ts <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
) QUALIFY row_number() OVER (PARTITION BY brand_id, source_order_id ORDER BY change_seq DESC, changed_ts DESC, op, amount_usd DESC NULLS LAST, order_status) = 1 AND op <> 'DELETE'
"""

DELETED_ORDER_RESTORE_SQL = f"""
SELECT * FROM ({ORDERS_AS_OF_SQL}) x
WHERE NOT EXISTS (SELECT 1 FROM ({CHANGE_APPLY_SQL}) y
                  WHERE y.brand_id = x.brand_id AND y.source_order_id = x.source_order_id)
"""

ORDER_MERGE_SQL = f"""
WITH t AS ({CANONICAL_ORDERS_SQL}), s AS (
  SELECT sha256(brand_id || '|' || source_order_id) AS order_key, brand_id, source_order_id,
         CAST(round(amount_usd, 2) AS DECIMAL(38,2)) AS amount_usd
  FROM order_changes WHERE op IN ('INSERT', 'UPDATE') AND amount_usd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY brand_id, source_order_id ORDER BY change_seq DESC, changed_ts DESC, change_id DESC) = 1
)
SELECT coalesce(t.order_key, s.order_key) AS order_key, t.customer_key,
       coalesce(t.brand_id, s.brand_id) AS brand_id, t.event_date,
       CAST(coalesce(s.amount_usd, t.amount_usd) AS DECIMAL(38,2)) AS amount_usd,
       coalesce(t.source_order_id, s.source_order_id) AS source_order_id
FROM t FULL JOIN s ON t.order_key = s.order_key
"""

BRAND_REVENUE_TREND_SQL = f"""
WITH w AS ({WEEKLY_SALES_SQL}), p AS (
  SELECT brand_id, date_diff('day', DATE '2024-01-01', week_start) / 7.0 AS x, CAST(revenue_usd AS DOUBLE) AS y FROM w
)
SELECT brand_id, count(*) AS n, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept, regr_r2(y, x) AS r2
FROM p GROUP BY 1
"""

BRAND_WEEKLY_CHANGE_SQL = f"""
WITH o AS ({CANONICAL_ORDERS_SQL}), w AS (
  SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, brand_id,
         CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd FROM o GROUP BY 1, 2
), l AS (
  SELECT brand_id, week_start, revenue_usd,
         lag(revenue_usd) OVER (PARTITION BY brand_id ORDER BY week_start) AS prev_revenue,
         lead(revenue_usd) OVER (PARTITION BY brand_id ORDER BY week_start) AS next_revenue FROM w
)
SELECT *, CAST(coalesce(revenue_usd - prev_revenue, revenue_usd) AS DECIMAL(38,2)) AS change,
       CASE WHEN prev_revenue <> 0 THEN round(CAST(coalesce(revenue_usd - prev_revenue, revenue_usd) AS DOUBLE)
                                              / CAST(prev_revenue AS DOUBLE) * 100, 2) END AS pct_change
FROM l
"""

FEED_RECONCILE_SQL = """
WITH raw AS (
  SELECT 'brand_a' AS brand_id, count(*) AS raw_rows, count(DISTINCT order_id) AS raw_ids FROM brand_a_orders
  UNION ALL SELECT 'brand_b', count(*), count(DISTINCT ord_number) FROM brand_b_orders
  UNION ALL SELECT 'brand_c', count(*), count(DISTINCT transaction_id) FROM brand_c_orders
), a AS (
  SELECT * FROM brand_a_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_ts DESC) = 1
), b AS (
  SELECT * FROM brand_b_orders QUALIFY row_number() OVER (PARTITION BY ord_number ORDER BY _batch_date DESC) = 1
), c AS (
  SELECT * FROM brand_c_orders QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _webhook_ts DESC) = 1
), kept AS (
  SELECT 'brand_a' AS brand_id,
         count(*) FILTER (WHERE transaction_ts IS NOT NULL) AS canonical_rows,
         CAST(sum(amount_usd) AS DECIMAL(38,9)) AS raw_amount FROM a
  UNION ALL SELECT 'brand_b', count(*) FILTER (WHERE net_amount IS NOT NULL), CAST(sum(net_amount) AS DECIMAL(38,9)) FROM b
  UNION ALL SELECT 'brand_c', count(*), CAST(sum(subtotal_price) AS DECIMAL(38,9)) FROM c
)
SELECT brand_id, raw_rows, raw_ids, canonical_rows, raw_ids - canonical_rows AS quarantined,
       raw_rows - raw_ids AS duplicate_rows, raw_amount, canonical_rows + (raw_ids - canonical_rows) = raw_ids AS matches
FROM raw JOIN kept USING (brand_id)
"""
