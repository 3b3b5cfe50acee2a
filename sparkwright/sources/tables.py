"""Typed readers for the raw tables.

Each raw feed has a declared schema; reading with it avoids inference and fails fast when a
landed file drifts. Column pruning and filters still push down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkwright.session import configure

MONEY = T.DecimalType(38, 9)

BRAND_A_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("_ingestion_ts", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
])

BRAND_B_SCHEMA = T.StructType([
    T.StructField("ord_number", T.StringType()),
    T.StructField("customer_uuid", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("location_code", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("gross_amount", MONEY),
    T.StructField("net_amount", MONEY),
    T.StructField("currency_code", T.StringType()),
    T.StructField("_batch_date", T.DateType()),
    T.StructField("_source_file", T.StringType()),
])

LINE_ITEM = T.StructType([
    T.StructField("variant_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
])

BRAND_C_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("loyalty_number", T.StringType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("subtotal_price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("fulfillment_status", T.StringType()),
    T.StructField("_webhook_ts", T.TimestampType()),
    T.StructField("_source_topic", T.StringType()),
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
])

FEED_SCHEMAS = {
    "brand_a_orders": BRAND_A_SCHEMA,
    "brand_b_orders": BRAND_B_SCHEMA,
    "brand_c_orders": BRAND_C_SCHEMA,
}

# Columns a feed row must carry to be usable downstream, per feed.
REQUIRED_COLUMNS = {
    "brand_a_orders": ["order_id", "cust_id", "product_id", "transaction_ts", "amount_usd", "channel"],
    "brand_b_orders": ["ord_number", "customer_uuid", "sku", "location_code", "txn_date",
                       "gross_amount", "net_amount", "currency_code"],
    "brand_c_orders": ["transaction_id", "variant_id", "shop_id", "created_at", "subtotal_price",
                       "currency"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table; the three order feeds use their declared schemas."""
    configure(spark)
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three brand order feeds (A: point of sale, B: ERP extracts, C: web shop)."""
    a, b, c = (read_table(spark, base_dir, n) for n in FEED_SCHEMAS)
    return a, b, c
