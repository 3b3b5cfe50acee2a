"""Stream jobs over the live sale messages and the site event stream.

Each entry point replays the given table in publish or ingest order, lets the Structured Streaming
jobs take every part as one micro-batch (``availableNow``) with checkpoints in the shared work
folder, and returns the last job's output table.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkwright.functions.core import hash_key
from sparkwright.session import work_dir
from sparkwright.sources.replay import replay
from sparkwright.sources.tables import read_table
from sparkwright.streaming import pos
from sparkwright.streaming.sessions import replay_sessions

ORDER_OUTPUT = ["message_id", "order_key", "customer_key", "brand_id", "store_key", "channel", "event_ts",
                "event_date", "amount_usd", "source_order_id", "window_start", "_pipeline_ts"]


class _Run:
    """Folders of one run: the message source, outputs and checkpoints."""

    def __init__(self, spark: SparkSession, src: str, name: str):
        self.root = work_dir(spark, name)
        self.source = self.path("source")
        self.messages = read_table(spark, src, "pos_messages")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replay(self, *jobs: Callable[[], StreamingQuery]) -> None:
        """Deliver the messages in publish order; after each part the jobs run one after another."""
        replay(self.messages, "publish_ts", self.source, lambda: [job().awaitTermination() for job in jobs])


def _run_pipeline(spark: SparkSession, src: str, name: str, late_split: bool = False,
                  then: Callable[[_Run], StreamingQuery] | None = None) -> _Run:
    """Run the sale pipeline and, after each of its batches, the job ``then`` that reads its output."""
    r = _Run(spark, src, name)
    kw = {}
    if late_split:
        kw = dict(late_path=r.path("late"), kept_path=r.path("kept"), marks_path=r.path("marks"))
    jobs = [lambda: pos.run_pipeline(spark, r.source, r.path("orders"), r.path("dead_letters"), r.path("ckpt/pipeline"), **kw)]
    if then:
        jobs.append(lambda: then(r))
    r.replay(*jobs)
    return r


def pos_stream_orders(spark: SparkSession, src: str) -> DataFrame:
    """Canonical orders produced by the live sale stream."""
    r = _run_pipeline(spark, src, "pos-orders")
    return spark.read.parquet(r.path("orders")).select(*ORDER_OUTPUT)


def pos_stream_dead_letters(spark: SparkSession, src: str) -> DataFrame:
    """Dead letters produced by the live sale stream."""
    r = _run_pipeline(spark, src, "pos-dead-letters")
    return spark.read.parquet(r.path("dead_letters")).select("message_id", "raw_message", "error", "received_ts")


def pos_stream_late_rows(spark: SparkSession, src: str) -> DataFrame:
    """Live sale rows that arrived after their window closed."""
    r = _run_pipeline(spark, src, "pos-late", late_split=True)
    return spark.read.schema(pos.LATE_SCHEMA).parquet(r.path("late")).drop("_batch_id")


def pos_stream_window_revenue(spark: SparkSession, src: str) -> DataFrame:
    """Five-minute revenue per store from the live stream."""
    r = _run_pipeline(spark, src, "pos-window", late_split=True, then=lambda r: pos.run_window_revenue(
        spark, r.path("kept"), r.path("windows"), r.path("ckpt/windows")))
    kept = spark.read.parquet(r.path("kept"))
    emitted = spark.read.parquet(r.path("windows")) if _exists(spark, r.path("windows")) else \
        pos.windowed_revenue(kept.limit(0))
    # The replay is bounded: windows still open when the input ends are flushed from kept rows.
    return pos.flush_open_windows(kept, emitted)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def pos_stream_sliding_revenue(spark: SparkSession, src: str) -> DataFrame:
    """Ten-minute windows sliding every five minutes, per channel."""
    w = F.window("event_ts", "10 minutes", "5 minutes").alias("w")
    r = _run_pipeline(spark, src, "pos-sliding", then=lambda r: pos.run_upsert_aggregate(
        spark, r.path("orders"), [w, F.col("channel")],
        [F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd")],
        r.path("sliding"), r.path("ckpt/sliding")))
    latest = pos.latest_version(spark.read.parquet(r.path("sliding")), ["w", "channel"])
    return latest.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel",
                         "orders", "revenue_usd")


def run_customer_totals(spark: SparkSession, orders_path: str, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running orders, revenue and latest sale per customer."""
    return pos.run_upsert_aggregate(
        spark, orders_path, [F.col("customer_key")],
        [F.count(F.lit(1)).alias("orders"), F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
         F.max("event_ts").alias("last_event_ts")], out_path, checkpoint)


def pos_stream_running_totals(spark: SparkSession, src: str) -> DataFrame:
    """Running orders and revenue per customer from the live stream."""
    r = _run_pipeline(spark, src, "pos-totals", then=lambda r: run_customer_totals(spark, r.path("orders"), r.path("totals"),
                                                                                   r.path("ckpt/totals")))
    return pos.latest_version(spark.read.parquet(r.path("totals")), ["customer_key"])


def pos_stream_high_value_alerts(spark: SparkSession, src: str) -> DataFrame:
    """Cross-border sales above 10,000 exported as JSON alerts."""
    r = _Run(spark, src, "pos-alerts")
    r.replay(lambda: pos.run_alerts(spark, r.source, r.path("alerts"), r.path("ckpt/alerts")))
    return spark.read.schema(pos.ALERT_SCHEMA).json(r.path("alerts")).drop("_batch_id")


def pos_stream_attribute_filter(spark: SparkSession, src: str) -> DataFrame:
    """Purchase messages chosen by attributes, payload untouched."""
    r = _Run(spark, src, "pos-filter")
    r.replay(lambda: pos.run_attribute_filter(spark, r.source, r.path("purchases"), r.path("ckpt/filter")))
    return spark.read.parquet(r.path("purchases"))


def pos_stream_discarding_panes(spark: SparkSession, src: str) -> DataFrame:
    """Per-micro-batch panes of newly arrived sales."""
    r = _run_pipeline(spark, src, "pos-panes", then=lambda r: pos.run_discarding_panes(
        spark, r.path("orders"), r.path("panes"), r.path("ckpt/panes")))
    return spark.read.parquet(r.path("panes")).drop("_batch_id")


# --- count trigger: custom keyed state --------------------------------------------------------

COUNT_TRIGGER_OUT = ("store_key string, window_start timestamp, pane string, orders bigint, "
                     "revenue_usd double, emitted_at_watermark timestamp")


# The days of all stores are dealt to this many states, so that a call handles many windows at once however long the history is.
WINDOW_GROUPS = 256


def _count_trigger(min_rows: int):
    window = ["store_key", "window_start"]

    def panes(kind: str, rows: pd.DataFrame, watermark: pd.Timestamp | None = None) -> pd.DataFrame:
        return rows[window].assign(pane=kind, orders=rows["orders"], revenue_usd=rows["revenue_usd"],
                                   emitted_at_watermark=pd.Series(watermark, rows.index, "datetime64[ns]"))

    def fire(key, batches, state: GroupState):
        """``windows`` are those still open: store, start in microseconds, sales so far and whether their early pane is out."""
        parts = [b.assign(orders=1, early=False).rename(columns={"amount": "revenue_usd"}) for b in batches] if not state.hasTimedOut else []
        parts = [p.groupby(window, as_index=False).agg({"orders": "sum", "revenue_usd": "sum", "early": "any"}) for p in parts if len(p)]
        if state.exists:
            stores, starts, orders, revenue, early = state.get
            parts.insert(0, pd.DataFrame({"store_key": list(stores), "window_start": pd.to_datetime(list(starts), unit="us").astype("datetime64[ns]"),
                                          "orders": list(orders), "revenue_usd": list(revenue), "early": list(early)}))
        windows = pd.concat(parts).groupby(window, as_index=False).agg({"orders": "sum", "revenue_usd": "sum", "early": "any"})
        first = ~windows["early"] & (windows["orders"] >= min_rows)
        yield panes("EARLY", windows[first])
        windows["early"] |= first
        # The watermark trails by window length and lateness: past the window start, no sale can be in time.
        watermark = pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms")
        closed = windows["window_start"] < watermark
        yield panes("FINAL", windows[closed], watermark)
        windows = windows[~closed]
        if windows.empty:
            if state.exists:
                state.remove()
            return
        state.update((windows["store_key"].tolist(), windows["window_start"].astype("datetime64[us]").astype("int64").tolist(), windows["orders"].tolist(),
                      windows["revenue_usd"].tolist(), windows["early"].tolist()))
        # A timer has to lie after the watermark.
        state.setTimeoutTimestamp(max(int(windows["window_start"].min().timestamp() * 1000), state.getCurrentWatermarkMs() + 1))
    return fire


def run_count_trigger(spark: SparkSession, kept_path: str, out_path: str, checkpoint: str, min_rows: int) -> StreamingQuery:
    """Early and final panes per store and window over the sales that came in time for their window."""
    stream = spark.readStream.schema(spark.read.parquet(kept_path).schema).parquet(kept_path)
    keyed = (stream.withWatermark("event_ts", f"{300 + pos.ALLOWED_LATENESS_SECONDS} seconds")
             .select(F.coalesce("store_key", F.lit("WEB")).alias("store_key"), "window_start", "event_ts",
                     F.col("amount_usd").cast("double").alias("amount")))
    keyed = keyed.withColumn("windows", F.pmod(F.xxhash64("store_key", F.to_date("window_start")), F.lit(WINDOW_GROUPS)))
    fired = keyed.groupBy("windows").applyInPandasWithState(
        _count_trigger(min_rows), COUNT_TRIGGER_OUT,
        "stores array<string>, starts array<bigint>, orders array<bigint>, revenue array<double>, early array<boolean>", "append",
        GroupStateTimeout.EventTimeTimeout)
    return (fired.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def pos_stream_count_trigger(spark: SparkSession, src: str, min_rows: int = 5) -> DataFrame:
    """Per store and 5-minute window: an EARLY pane once ``min_rows`` sales arrived, then one FINAL
    pane when the watermark passes the window (custom keyed state with event-time timeouts).

    Windows still open when the replay ends get their FINAL pane from the kept rows, without a watermark.
    """
    r = _run_pipeline(spark, src, "pos-count-trigger", late_split=True, then=lambda r: run_count_trigger(
        spark, r.path("kept"), r.path("fired"), r.path("ckpt/fired"), min_rows))
    fired = spark.read.schema(COUNT_TRIGGER_OUT).parquet(r.path("fired"))
    still_open = (spark.read.parquet(r.path("kept"))
                  .withColumn("store_key", F.coalesce("store_key", F.lit("WEB")))
                  .join(fired.where("pane = 'FINAL'"), ["store_key", "window_start"], "left_anti")
                  .groupBy("store_key", "window_start")
                  .agg(F.lit("FINAL").alias("pane"), F.count(F.lit(1)).alias("orders"),
                       F.sum(F.col("amount_usd").cast("double")).alias("revenue_usd"),
                       F.lit(None).cast("timestamp").alias("emitted_at_watermark")))
    return fired.unionByName(still_open)


# --- site event stream ------------------------------------------------------------------------

def site_stream_sessions(spark: SparkSession, src: str) -> DataFrame:
    """Session windows of the site event stream, closed by 30 minutes without events."""
    sessions = replay_sessions(read_table(spark, src, "site_events"), work_dir(spark, "site-sessions"))
    return sessions.select("user_id", "session_start", "session_end", "events")


def site_stream_abandoned_carts(spark: SparkSession, src: str) -> DataFrame:
    """Sessions that ended with something in the cart and no purchase after it, for reminders."""
    sessions = replay_sessions(read_table(spark, src, "site_events"), work_dir(spark, "abandoned-carts"))
    return sessions.where("items > 0").select("user_id", "session_start", "items", "first_cart_ts", "last_page",
                                              F.col("session_end").alias("abandoned_ts"))


ABANDONED_CARTS_SQL = """
WITH events AS (
    SELECT DISTINCT ON (event_id) user_id, event_ts, event_id, lower(trim(event_type)) AS event_type, page
    FROM site_events WHERE user_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS first
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(first) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session FROM marked
), sessions AS (
    SELECT user_id, session, min(event_ts) AS session_start, max(event_ts) AS last_ts,
           max((event_ts, event_id)) FILTER (WHERE event_type = 'purchase') AS bought
    FROM numbered GROUP BY user_id, session
)
SELECT user_id, session_start, count(*) AS items, min(event_ts) AS first_cart_ts, arg_max(page, (event_ts, event_id)) AS last_page,
       any_value(last_ts) + INTERVAL 30 MINUTE AS abandoned_ts
FROM numbered JOIN sessions USING (user_id, session)
WHERE event_type = 'add_to_cart' AND (bought IS NULL OR (event_ts, event_id) > bought)
GROUP BY user_id, session, session_start
"""


CLICK_JOIN_OUT = ("message_id string, order_id string, cust_id bigint, sale_ts timestamp, event_id string, "
                  "user_id string, click_ts timestamp, page string")


def run_order_click_join(spark: SparkSession, messages: str, events: str, links: DataFrame, out_path: str, checkpoint: str,
                         within: str = "10 minutes", sale_lateness: str = "1 hour", click_lateness: str = "3 days") -> StreamingQuery:
    """Live sales joined to the same customer's site purchase events within ``within``, as two streams.

    Sales may come ``sale_lateness`` and site events ``click_lateness`` after newer ones of their
    stream. Both sides carry watermarks of that length and the join condition bounds event time on both sides, so join
    state is evicted once the watermarks pass. ``links`` (user_id, source_customer_id) names the site users of a
    customer; sales of customers without one have no clicks.
    """
    msgs = spark.readStream.schema(pos.MESSAGE_SCHEMA).parquet(messages).withColumn("_m", pos.sale_map(F.col("data")))
    f = pos.sale_fields(F.col("_m"))
    sales = (msgs.where(pos.sale_error(F.col("_m")).isNull())
             .select("message_id", f["order_id"].alias("order_id"), f["cust_id"].alias("cust_id"),
                     f["event_ts"].alias("sale_ts"))
             # Redeliveries repeat the payload, so deduplicating on the sale-time watermark is exact.
             .withWatermark("sale_ts", sale_lateness).dropDuplicatesWithinWatermark(["message_id"])
             .join(links.select(F.col("user_id").alias("user_ref"), F.col("source_customer_id").cast("bigint").alias("cust_id")), "cust_id"))
    clicks = (spark.readStream.schema(spark.read.parquet(events).schema)
              .parquet(events).where(F.lower(F.trim("event_type")) == "purchase")
              .select("event_id", "user_id", F.col("event_ts").alias("click_ts"), "page")
              .withWatermark("click_ts", click_lateness))
    cond = ((clicks.user_id == sales.user_ref)
            & (clicks.click_ts >= sales.sale_ts - F.expr(f"INTERVAL {within}"))
            & (clicks.click_ts <= sales.sale_ts + F.expr(f"INTERVAL {within}")))
    joined = sales.join(clicks, cond, "inner").select(
        sales.message_id, sales.order_id, sales.cust_id, sales.sale_ts, clicks.event_id, clicks.user_id,
        clicks.click_ts, clicks.page)
    return (joined.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def site_stream_order_click_join(spark: SparkSession, src: str) -> DataFrame:
    """Live sales joined to the site purchase events of the same customer."""
    root = work_dir(spark, "pos-click-join")
    messages, events, out = f"{root}/messages", f"{root}/events", f"{root}/joined"
    read_table(spark, src, "site_events").write.parquet(events)
    links = read_table(spark, src, "site_user_links")
    replay(read_table(spark, src, "pos_messages"), "publish_ts", messages,
           lambda: run_order_click_join(spark, messages, events, links, out, f"{root}/ckpt").awaitTermination())
    return spark.read.schema(CLICK_JOIN_OUT).parquet(out)


RISK_THRESHOLD = 0.8


def run_risk_route(spark: SparkSession, orders_path: str, scores: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Add each customer's fraud-risk score to live sales and send those above the threshold to ``follow_up``.

    Every sale is kept; one without a score is routed as ``normal``.
    """
    risk = scores.select(hash_key("brand_a", F.col("source_customer_id")).alias("customer_key"), "risk_score")
    sales = spark.readStream.schema(spark.read.parquet(orders_path).schema).parquet(orders_path)
    # A merge join: a broadcast would bring all scores to the driver again in every micro-batch.
    routed = (sales.join(risk.hint("merge"), "customer_key", "left")
              .withColumn("route", F.when(F.col("risk_score") > RISK_THRESHOLD, "follow_up").otherwise("normal"))
              .select("message_id", "customer_key", "event_ts", "amount_usd", "risk_score", "route"))
    return (routed.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def pos_stream_risk_route(spark: SparkSession, src: str) -> DataFrame:
    """Live sales with their customer's fraud-risk score, risky ones flagged for follow-up."""
    r = _run_pipeline(spark, src, "pos-risk", then=lambda r: run_risk_route(
        spark, r.path("orders"), read_table(spark, src, "customer_risk_scores"), r.path("routed"), r.path("ckpt/routed")))
    return spark.read.parquet(r.path("routed"))
