"""Quality checks over the raw feeds: the brand A rule set, alerts, freshness, volume, accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.quality import (Rule, age_micros, completeness, freshness_status, run_rules,
                                           uniqueness, validity, volume_anomaly, whole_seconds)
from sparkwright.sources.tables import read_table

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
BRAND_A_TABLE = "raw_brand_a.orders"


def bad_amount_or_channel() -> Column:
    """Brand A validity rule: non-positive amount or a channel other than PHYSICAL/DIGITAL."""
    return (F.col("amount_usd") <= 0) | ~F.col("channel").isin("PHYSICAL", "DIGITAL")


def brand_a_rules() -> list[Rule]:
    """The brand A rule set: completeness, uniqueness and validity (0.5% tolerated)."""
    return [completeness("product_id"), completeness("transaction_ts"), uniqueness("order_id"),
            validity("validity_amount_channel", bad_amount_or_channel(), 0.5)]


def brand_a_checks(a: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The brand A rule set evaluated at ``as_of`` in the quality-results shape."""
    return run_rules(a, brand_a_rules(), BRAND_A_TABLE, as_of, fresh_ts="transaction_ts")


def alerts(results: DataFrame, as_of: dt.datetime, hours: int = 2) -> DataFrame:
    """Failed checks of the last ``hours`` hours (any FAIL alerts, whatever its share)."""
    since = as_of - dt.timedelta(hours=hours)
    return (results.where((F.col("status") == "FAIL") & (F.col("check_ts") >= F.lit(since)))
            .select("check_ts", "check_name", "dimension", "failed_rows", "total_rows", "failure_pct", "status"))


def freshness_by_source(spark: SparkSession, src: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Newest record time per raw feed, its age against ``as_of`` and a PASS/WARN/FAIL level."""
    newest = [
        ("brand_a_orders", read_table(spark, src, "brand_a_orders").agg(F.max("transaction_ts"))),
        ("brand_b_orders", read_table(spark, src, "brand_b_orders").agg(F.max("txn_date").cast("timestamp"))),
        ("brand_c_orders", read_table(spark, src, "brand_c_orders").agg(F.max("created_at"))),
        ("pos_messages", read_table(spark, src, "pos_messages").agg(F.max("publish_ts"))),
        ("site_events", read_table(spark, src, "site_events").agg(F.max("event_ts"))),
    ]
    parts = [df.toDF("newest_ts").select(F.lit(name).alias("table_name"), "newest_ts") for name, df in newest]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    age = age_micros(F.lit(as_of).cast("timestamp"), F.col("newest_ts"))
    return u.select("table_name", "newest_ts", whole_seconds(age).alias("age_seconds"),
                    freshness_status(age).alias("status"))


def brand_a_volume(a: DataFrame) -> DataFrame:
    """Daily brand A volume against the mean of the seven days before."""
    counts = (a.where(F.col("transaction_ts").isNotNull()).groupBy(F.to_date("transaction_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return volume_anomaly(counts, "day", dt.date(2024, 1, 1), dt.date(2024, 3, 31), dt.date(2024, 1, 8))


def line_item_accuracy(c: DataFrame, b: DataFrame) -> DataFrame:
    """Web orders whose line items do not add up to the subtotal; ERP rows with net above gross."""
    line = lambda x: x["quantity"].cast("decimal(20,0)") * x["unit_price"].cast("decimal(20,2)")
    items_sum = F.aggregate("line_items", F.lit(0).cast("decimal(38,2)"),
                            lambda acc, x: (acc + line(x)).cast("decimal(38,2)"))
    rule_c = (c.where(F.col("line_items").isNotNull() & (F.size("line_items") > 0))
              .withColumn("_sum", F.round(items_sum, 2))
              .where(F.col("_sum") != F.col("subtotal_price"))
              .select(F.lit("items_sum").alias("rule"), F.col("transaction_id").alias("source_id"),
                      (F.col("subtotal_price") - F.col("_sum")).cast("double").alias("detail")))
    rule_b = (b.where(F.col("net_amount") > F.col("gross_amount"))
              .select(F.lit("net_le_gross").alias("rule"), F.col("ord_number").alias("source_id"),
                      (F.col("net_amount") - F.col("gross_amount")).cast("double").alias("detail")))
    return rule_c.unionByName(rule_b)


# --- entry points -----------------------------------------------------------------------------

def dq_brand_a_checks(spark: SparkSession, src: str) -> DataFrame:
    """Quality results of the brand A rule set at the default as-of time."""
    return brand_a_checks(read_table(spark, src, "brand_a_orders"))


def dq_alerts(spark: SparkSession, src: str) -> DataFrame:
    """Failed brand A checks of the last two hours (two runs, three hours apart)."""
    a = read_table(spark, src, "brand_a_orders")
    runs = brand_a_checks(a, AS_OF).unionByName(brand_a_checks(a, AS_OF - dt.timedelta(hours=3)))
    return alerts(runs, AS_OF)


def dq_freshness_by_source(spark: SparkSession, src: str) -> DataFrame:
    """Freshness of every raw feed at the default as-of time."""
    return freshness_by_source(spark, src)


def dq_volume_anomaly(spark: SparkSession, src: str) -> DataFrame:
    """Brand A volume anomalies per day of the first quarter."""
    return brand_a_volume(read_table(spark, src, "brand_a_orders"))


def dq_line_item_accuracy(spark: SparkSession, src: str) -> DataFrame:
    """Web orders whose items miss the subtotal and ERP rows with net above gross."""
    return line_item_accuracy(read_table(spark, src, "brand_c_orders"), read_table(spark, src, "brand_b_orders"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------------------

def _checks_sql(as_of: str) -> str:
    return f"""
WITH t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE product_id IS NULL) AS f_pid,
         count(*) FILTER (WHERE transaction_ts IS NULL) AS f_ts,
         count(*) - count(DISTINCT order_id) AS f_uid,
         count(*) FILTER (WHERE amount_usd <= 0 OR channel NOT IN ('PHYSICAL', 'DIGITAL')) AS f_val,
         (epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(max(transaction_ts))) / 1000000.0 AS age
  FROM brand_a_orders
), r AS (
  SELECT 'completeness_product_id' AS check_name, 'COMPLETENESS' AS dimension, f_pid AS failed_rows, total AS total_rows, 0.0 AS threshold_pct, age FROM t
  UNION ALL SELECT 'completeness_transaction_ts', 'COMPLETENESS', f_ts, total, 0.0, age FROM t
  UNION ALL SELECT 'uniqueness_order_id', 'UNIQUENESS', f_uid, total, 0.0, age FROM t
  UNION ALL SELECT 'validity_amount_channel', 'VALIDITY', f_val, total, 0.5, age FROM t
  UNION ALL SELECT 'timeliness_freshness', 'TIMELINESS', CASE WHEN age > 3600 THEN 1 ELSE 0 END, 1, NULL, age FROM t
)
SELECT TIMESTAMPTZ '{as_of}' AS check_ts, 'raw_brand_a.orders' AS table_name, check_name, dimension,
       CAST(failed_rows AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows,
       failed_rows * 100.0 / total_rows AS failure_pct,
       CASE WHEN check_name = 'timeliness_freshness' THEN
              CASE WHEN age <= 3600 THEN 'PASS' WHEN age <= 10800 THEN 'WARN' ELSE 'FAIL' END
            WHEN threshold_pct = 0 THEN CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END
            WHEN failed_rows * 100.0 / total_rows <= threshold_pct THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(threshold_pct AS DOUBLE) AS threshold_pct
FROM r
"""


DQ_BRAND_A_CHECKS_SQL = _checks_sql("2024-04-01 00:00:00+00")

DQ_ALERTS_SQL = f"""
SELECT check_ts, check_name, dimension, failed_rows, total_rows, failure_pct, status FROM (
  ({_checks_sql("2024-04-01 00:00:00+00")})
  UNION ALL
  ({_checks_sql("2024-03-31 21:00:00+00")})
) WHERE status = 'FAIL' AND check_ts >= TIMESTAMPTZ '2024-03-31 22:00:00+00'
"""

DQ_FRESHNESS_BY_SOURCE_SQL = """
WITH n AS (
  SELECT 'brand_a_orders' AS table_name, max(transaction_ts) AS newest_ts FROM brand_a_orders
  UNION ALL SELECT 'brand_b_orders', CAST(max(txn_date) AS TIMESTAMPTZ) FROM brand_b_orders
  UNION ALL SELECT 'brand_c_orders', max(created_at) FROM brand_c_orders
  UNION ALL SELECT 'pos_messages', max(publish_ts) FROM pos_messages
  UNION ALL SELECT 'site_events', max(event_ts) FROM site_events
), a AS (SELECT *, epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest_ts) AS age_us FROM n)
SELECT table_name, newest_ts, CAST(trunc(age_us / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN age_us <= 3600000000 THEN 'PASS' WHEN age_us <= 10800000000 THEN 'WARN' ELSE 'FAIL' END AS status
FROM a
"""

DQ_VOLUME_ANOMALY_SQL = """
WITH s AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(timezone('UTC', transaction_ts) AS DATE) AS day, count(*) AS n FROM brand_a_orders
      WHERE transaction_ts IS NOT NULL GROUP BY 1),
j AS (SELECT s.day, coalesce(c.n, 0) AS rows_today FROM s LEFT JOIN c USING (day)),
w AS (SELECT day, rows_today, avg(CAST(rows_today AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_avg FROM j)
SELECT day, CAST(rows_today AS BIGINT) AS rows_today, prior_avg,
       CASE WHEN prior_avg <> 0 THEN abs(rows_today - prior_avg) / prior_avg * 100.0 END AS deviation_pct,
       CASE WHEN prior_avg <> 0 AND abs(rows_today - prior_avg) / prior_avg * 100.0 > 30 THEN 'FAIL' ELSE 'PASS' END AS status
FROM w WHERE day >= DATE '2024-01-08'
"""

DQ_LINE_ITEM_ACCURACY_SQL = """
WITH c AS (
  SELECT transaction_id, subtotal_price,
         round(list_sum(list_transform(line_items, lambda i: CAST(i.quantity AS DECIMAL(20,0)) * CAST(i.unit_price AS DECIMAL(20,2)))), 2) AS s
  FROM brand_c_orders WHERE line_items IS NOT NULL AND len(line_items) > 0
)
SELECT 'items_sum' AS rule, transaction_id AS source_id, CAST(subtotal_price - s AS DOUBLE) AS detail FROM c WHERE s <> subtotal_price
UNION ALL
SELECT 'net_le_gross', ord_number, CAST(net_amount - gross_amount AS DOUBLE) FROM brand_b_orders WHERE net_amount > gross_amount
"""
