"""Streaming twin of the brand A feed: live sale messages → canonical orders, dead letters,
late rows, windowed revenue, running totals, alerts and panes.

Batch and stream share the same column expressions (:func:`sale_fields`, :func:`sale_error`,
:func:`canonical_sale`). Writes inside ``foreachBatch`` publish the folder of their batch id once,
so a retried micro-batch adds nothing and streams that read the output see each row once; all
outputs of the pipeline share one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.errors import AnalysisException

from sparkwright.functions.core import hash_key, money
from sparkwright.operators.relational import keep_latest
from sparkwright.operators.windows import prefix_max_before
from sparkwright.plans.partner import STRICT_JSON
from sparkwright.streaming.output import write_batch
from sparkwright.streaming.seen_ids import SeenIds

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("attributes", T.StructType([
        T.StructField("event_type", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("origin", T.StringType()),
    ])),
    T.StructField("data", T.StringType()),
])

REQUIRED = ["order_id", "cust_id", "amount_usd", "transaction_ts", "channel"]
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
WINDOW = "5 minutes"
ALLOWED_LATENESS_SECONDS = 120


def sale_map(data: Column) -> Column:
    """The payload (leading byte-order mark removed) as ``map<string, variant>``; NULL unless a JSON object."""
    return F.from_json(F.regexp_replace(data, r"^\uFEFF", ""), "map<string,variant>", STRICT_JSON)


def _type(m: Column, k: str) -> Column:
    return F.when(F.map_contains_key(m, k), F.schema_of_variant(m[k]))


def _text(m: Column, k: str) -> Column:
    return F.variant_get(m[k], "$", "string")


def sale_fields(m: Column) -> dict[str, Column]:
    """Typed fields of a sale payload (NULL where absent or of the wrong JSON type)."""
    is_num = F.coalesce(_type(m, "amount_usd").rlike(_NUMBER), F.lit(False))
    ts_text = F.when(_type(m, "transaction_ts") == "STRING", _text(m, "transaction_ts"))
    return {
        "order_id": _text(m, "order_id"),
        "cust_id": F.try_variant_get(m["cust_id"], "$", "bigint"),
        "store_id": F.when(_type(m, "store_id") == "STRING", _text(m, "store_id")),
        "channel": _text(m, "channel"),
        "amount_is_number": is_num,
        "amount": F.when(is_num, F.try_variant_get(m["amount_usd"], "$", "decimal(38,9)")),
        "amount_double": F.when(is_num, F.try_variant_get(m["amount_usd"], "$", "double")),
        "discount": F.try_variant_get(m["discount_pct"], "$", "decimal(9,4)"),
        "event_ts": F.try_to_timestamp(ts_text),
        "country_code": F.when(_type(m, "country_code") == "STRING", _text(m, "country_code")),
        "home_country": F.when(_type(m, "home_country") == "STRING", _text(m, "home_country")),
    }


def sale_error(m: Column) -> Column:
    """The first failed check of a sale message, or NULL when it is valid."""
    f = sale_fields(m)
    e = F.when(m.isNull(), F.lit("invalid JSON"))
    for k in REQUIRED:
        e = e.when(~F.map_contains_key(m, k) | (_type(m, k) == "VOID"), F.lit(f"Missing required field: {k}"))
    return (e.when(~f["amount_is_number"], "amount_usd must be a number")
            .when(f["amount_double"] <= 0, "amount_usd must be positive")
            .when(f["event_ts"].isNull(), "invalid transaction_ts"))


def canonical_sale(m: Column) -> list[Column]:
    """Canonical order columns of a valid sale (brand A keys, discounted cents, 5-minute window)."""
    f = sale_fields(m)
    keep = (F.lit(1) - F.coalesce(f["discount"], F.lit(0).cast("decimal(9,4)"))).cast("decimal(10,4)")
    return [
        hash_key("brand_a", f["order_id"]).alias("order_key"),
        hash_key("brand_a", f["cust_id"].cast("string")).alias("customer_key"),
        F.lit("brand_a").alias("brand_id"),
        f["store_id"].alias("store_key"),
        f["channel"].alias("channel"),
        f["event_ts"].alias("event_ts"),
        F.to_date(f["event_ts"]).alias("event_date"),
        money(f["amount"].cast("decimal(28,2)") * keep).alias("amount_usd"),
        f["order_id"].alias("source_order_id"),
        F.window(f["event_ts"], WINDOW).start.alias("window_start"),
    ]


LATE_SCHEMA = ("message_id string, order_key string, store_key string, event_ts timestamp, "
               "window_start timestamp, amount_usd decimal(38,2), publish_ts timestamp, lateness_seconds bigint, "
               "_batch_id int")

ORDER_COLUMNS = ["message_id", "order_key", "customer_key", "brand_id", "store_key", "channel", "event_ts",
                 "event_date", "amount_usd", "source_order_id", "window_start", "_pipeline_ts"]


def split_messages(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid canonical orders, dead letters) of a batch of deduplicated messages."""
    p = msgs.withColumn("_m", sale_map(F.col("data"))).withColumn("_error", sale_error(F.col("_m")))
    valid = (p.where(F.col("_error").isNull())
             .select("message_id", "publish_ts", *canonical_sale(F.col("_m")),
                     F.current_timestamp().alias("_pipeline_ts")))
    dead = p.where(F.col("_error").isNotNull()).select(
        "message_id", F.col("data").alias("raw_message"), F.col("_error").alias("error"),
        F.col("publish_ts").alias("received_ts"))
    return valid, dead


def first_copies(batch: DataFrame, seen: SeenIds, batch_id: int) -> DataFrame:
    """The earliest-published copy of each message id not seen in an earlier micro-batch.

    Ids are kept without a time limit, so a redelivery is dropped however late it comes. A retried
    batch gives the same rows. The result is cached; the caller releases it.
    """
    firsts = seen.unseen(keep_latest(batch, ["message_id"], [F.col("publish_ts"), F.col("data")]), batch_id).cache()
    seen.add(firsts, batch_id)
    return firsts


def mark_late(valid: DataFrame, prior_max: Column | None, lateness_s: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Flag rows whose window closed (end + lateness) before the largest earlier event time.

    Earlier means published earlier (ties by message id). ``prior_max`` carries the high-water mark
    of previous micro-batches; within the batch a running maximum over publish order finishes it.
    """
    scanned = prefix_max_before(valid, ["publish_ts", "message_id"], "event_ts",
                                F.date_trunc("minute", "publish_ts"), out="_within")
    before = F.col("_within") if prior_max is None else F.greatest("_within", prior_max)
    limit = F.col("window_start") + F.expr(f"INTERVAL {300 + lateness_s} SECONDS")
    return (scanned.withColumn("_prior", before).drop("_within")
            .withColumn("late", F.coalesce(limit <= F.col("_prior"), F.lit(False))))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # the table does not exist before the first batch
        return None


def run_pipeline(spark: SparkSession, source: str, orders_path: str, dead_letter_path: str, checkpoint: str,
                 late_path: str | None = None, kept_path: str | None = None, marks_path: str | None = None,
                 available_now: bool = True):
    """Start the sale-message pipeline over a folder of message files.

    Valid rows go to ``orders_path``, failures with raw text to ``dead_letter_path``. With
    ``late_path``/``kept_path``/``marks_path``, rows arriving after their window closed are split
    off; the high-water mark per batch is stored so a replayed batch sees the same marks.
    """
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)

    seen = SeenIds(spark, f"{checkpoint.rstrip('/')}-seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch, seen, batch_id)
        valid, dead = split_messages(firsts)
        valid = valid.cache()
        write_batch(valid.drop("publish_ts"), orders_path, batch_id)
        write_batch(dead, dead_letter_path, batch_id)
        if late_path and kept_path and marks_path:
            marks = _read_or_none(spark, marks_path)
            prior = None
            if marks is not None:
                row = marks.where(F.col("_batch_id") < batch_id).agg(F.max("max_event_ts")).first()
                prior = row[0]
            flagged = mark_late(valid, F.lit(prior).cast("timestamp") if prior is not None else None).cache()
            write_batch(flagged.where(~F.col("late")).drop("late", "_prior"), kept_path, batch_id)
            late = flagged.where("late").select(
                "message_id", "order_key", "store_key", "event_ts", "window_start", "amount_usd", "publish_ts",
                F.floor((F.unix_micros("_prior") - F.unix_micros("window_start")) / 1_000_000 - 300)
                .cast("bigint").alias("lateness_seconds"))
            write_batch(late, late_path, batch_id)
            write_batch(valid.agg(F.max("event_ts").alias("max_event_ts")), marks_path, batch_id)
            flagged.unpersist()
        valid.unpersist()
        firsts.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch id per key (an upsert log read as a table)."""
    w = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch_id")


def windowed_revenue(kept: DataFrame) -> DataFrame:
    """Revenue per 5-minute window and store (NULL store is its own group)."""
    return (kept.groupBy("window_start", "store_key")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
                 F.count_distinct("customer_key").alias("customers"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                    "store_key", "orders", "revenue_usd", "customers"))


def run_window_revenue(spark: SparkSession, kept_path: str, out_path: str, checkpoint: str,
                       available_now: bool = True):
    """Event-time 5-minute revenue per store, emitted once per window after it closes (append).

    The input holds rows that were not late, so the watermark never drops them.
    """
    # Each trigger takes all new files: files of one upstream batch are not in event-time order,
    # so splitting them across triggers would let the watermark run ahead of unread rows.
    kept = spark.readStream.schema(spark.read.parquet(kept_path).schema).parquet(kept_path)
    agg = (kept.withWatermark("event_ts", f"{ALLOWED_LATENESS_SECONDS} seconds")
           .groupBy(F.window("event_ts", WINDOW).alias("w"), "store_key")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
                F.size(F.collect_set("customer_key")).cast("bigint").alias("customers"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "store_key",
                   "orders", "revenue_usd", "customers"))
    w = agg.writeStream.outputMode("append").format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def flush_open_windows(kept: DataFrame, emitted: DataFrame) -> DataFrame:
    """At the end of a bounded replay: windows still open in the stream, computed from kept rows."""
    open_rows = kept.join(emitted.select("window_start", "store_key"),
                          (kept.window_start == emitted.window_start) & kept.store_key.eqNullSafe(emitted.store_key),
                          "left_anti")
    return emitted.unionByName(windowed_revenue(open_rows))


def run_upsert_aggregate(spark: SparkSession, source_path: str, keys: list[Column], aggs: list[Column],
                         out_path: str, checkpoint: str, watermark: tuple[str, str] | None = None,
                         available_now: bool = True):
    """A running aggregate in update mode; each batch appends its updated rows under its batch id."""
    src = spark.readStream.schema(spark.read.parquet(source_path).schema).parquet(source_path)
    if watermark:
        src = src.withWatermark(*watermark)
    agg = src.groupBy(*keys).agg(*aggs)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def run_discarding_panes(spark: SparkSession, orders_path: str, out_path: str, checkpoint: str,
                         available_now: bool = True):
    """Each micro-batch's newly arrived sales per window and store (panes sum to the window totals)."""
    src = spark.readStream.schema(spark.read.parquet(orders_path).schema).parquet(orders_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        pane = (batch.groupBy("window_start", "store_key")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd")))
        write_batch(pane.withColumn("pane", F.lit(batch_id)), out_path, batch_id)

    w = src.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def run_alerts(spark: SparkSession, source: str, out_path: str, checkpoint: str, threshold: float = 10_000.0,
               available_now: bool = True):
    """Continuously export cross-border sales above ``threshold`` as JSON lines, each message once.

    Only the ids of alerts are remembered, so the state stays as small as the output.
    """
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source).withColumn("_m", sale_map(F.col("data")))
    f = sale_fields(F.col("_m"))
    chosen = stream.where(sale_error(F.col("_m")).isNull()).where(
        (f["amount_double"] > threshold) & (f["country_code"] != f["home_country"])).drop("_m")
    seen = SeenIds(spark, f"{checkpoint.rstrip('/')}-seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch, seen, batch_id)
        sale = sale_fields(F.col("_m"))
        alerts = firsts.withColumn("_m", sale_map(F.col("data"))).select(
            "message_id", *(sale[c].alias(c) for c in ("order_id", "cust_id")), sale["amount_double"].alias("amount"),
            *(sale[c].alias(c) for c in ("country_code", "home_country")), F.current_timestamp().alias("alert_ts"))
        write_batch(alerts, out_path, batch_id, "json")
        firsts.unpersist()

    w = chosen.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


ALERT_SCHEMA = ("message_id string, order_id string, cust_id bigint, amount double, country_code string, "
                "home_country string, alert_ts timestamp")


def run_attribute_filter(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         event_type: str = "purchase", available_now: bool = True):
    """Deliver only messages whose attributes match, without reading the payload."""
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    out = (stream.where(F.col("attributes.event_type") == event_type)
           .select("message_id", "publish_ts", F.col("attributes.store_id").alias("store_id"), "data"))
    w = out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
