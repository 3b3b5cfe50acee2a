"""Ordered-scan operators that stay distributed when one key dominates.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends all rows of a user to one task. When one
login holds a large share of all rows, that task becomes the job. These operators split the scan
into (key, time-chunk) pieces, solve each piece locally, and stitch the pieces with a second,
much smaller scan over one summary row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int,
               chunk: str = "hour") -> DataFrame:
    """Add ``session_no`` (1-based per key): a new session starts after more than ``gap_seconds``.

    Rows are ordered by (ts, tiebreak) within a key. The scan runs per (key, chunk of ts) and a
    running offset per key over the chunk summaries numbers sessions globally.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    us = F.unix_micros(F.col(ts))
    e = df.withColumn("_chunk", F.date_trunc(chunk, F.col(ts)))
    w_chunk = Window.partitionBy(key, "_chunk").orderBy(F.col(ts), F.col(tiebreak))
    e = (e.withColumn("_prev", F.lag(us).over(w_chunk))
         .withColumn("_start", F.when(F.col("_prev").isNull() | (us - F.col("_prev") > gap), 1).otherwise(0))
         .withColumn("_run", F.sum("_start").over(w_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = (e.groupBy(key, "_chunk")
              .agg(F.min(us).alias("_first"), F.max(us).alias("_last"), F.sum("_start").alias("_starts")))
    w_key = Window.partitionBy(key).orderBy("_chunk")
    pieces = (pieces.withColumn("_prev_last", F.lag("_last").over(w_key))
              .withColumn("_first_starts",
                          F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap))
              # The first row of a piece was counted as a start provisionally.
              .withColumn("_real", F.col("_starts") - F.when(F.col("_first_starts"), 0).otherwise(1))
              .withColumn("_offset", F.coalesce(F.sum("_real").over(w_key.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
              .select(key, "_chunk", "_offset", "_first_starts"))
    out = e.join(pieces, [key, "_chunk"])
    # Within a piece every provisional start but the first is real; the first depends on the
    # previous piece, so subtract one from the running count when it is not a real start.
    session_no = (F.col("_offset") + F.col("_run")
                  - F.when(F.col("_first_starts"), 0).otherwise(1)).cast("bigint")
    return out.withColumn("session_no", session_no).drop("_chunk", "_prev", "_start", "_run", "_offset",
                                                          "_first_starts")


def prefix_max_before(df: DataFrame, order: list[str], value: str, chunk: Column,
                      out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among rows strictly before each row in a global order.

    A global running maximum would run in one task. Instead each chunk (a coarse, ordered bucket
    of the order's leading column) takes its own maximum; a running maximum over the chunk
    summaries gives each chunk its starting value; and a per-chunk window finishes the scan.
    """
    e = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_in", F.max(value).over(w_in))
    summary = e.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    # One row per chunk: a tiny single-partition window over the chunk list.
    summary = summary.withColumn(
        "_before", F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    joined = e.join(summary.select("_chunk", "_before"), "_chunk")
    return (joined.withColumn(out, F.greatest("_in", "_before"))
            .drop("_chunk", "_in", "_before"))


def first_last_nth(df: DataFrame, keys: list[str], order: list[Column], value: str, n: int = 2) -> DataFrame:
    """First, last and n-th value of ``value`` per key over an explicit whole-partition frame.

    Suited to bounded groups; for keys that may hold a large share of rows prefer
    ``row_number() <= k`` filters, which Spark cuts before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(*keys, F.first_value(value).over(w).alias(f"first_{value}"),
                     F.last_value(value).over(w).alias(f"last_{value}"),
                     F.nth_value(value, n).over(w).alias(f"nth_{value}")).distinct()
