"""Site sessions from the live event stream, on keyed state with event-time timers.

Users are dealt to ``USER_GROUPS`` groups; the state of a group is the list of its users' open sessions, so that one access
serves many users. An event joins, extends or merges its user's sessions, in whatever order events come. When the watermark
has passed a session's end, a timer emits the session once and removes it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sparkwright.sources.replay import replay
from sparkwright.streaming.output import write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATENESS = dt.timedelta(days=3)
GAP = dt.timedelta(minutes=30)
USER_GROUPS = 256

SESSION = ("user_id string, session_start timestamp, session_end timestamp, events bigint, items bigint, "
           "first_cart_ts timestamp, last_page string")
# A JSON list of [user, start, last, events, bought, carts], since nested columns would be converted field by field in every batch.
# Times in microseconds. ``bought`` is the last purchase [ts, id], ``carts`` the add-to-cart events [ts, id, page] after it.
_STATE = "sessions string"


def merged(sessions: list[tuple], gap: int) -> list[tuple]:
    """Join sessions no more than ``gap`` apart; each is (start, last, events, bought, carts).

    The result doesn't depend on the order in which events came: of all carts, those after the latest purchase count.
    """
    found = []
    for start, last, events, bought, carts in sorted(sessions, key=lambda s: s[:2]):
        if found and start - found[-1][1] <= gap:
            session = found[-1]
            session[1] = max(session[1], last)
            session[2] += events
            session[3] = max((b for b in (session[3], bought) if b), default=None)
            session[4] += carts
        else:
            found.append([start, last, events, bought, [*carts]])
    return [(start, last, events, bought, sorted(c for c in carts if not bought or c[:2] > bought)) for start, last, events, bought, carts in found]


def _times(micros: list[int | None]) -> pd.Series:
    return pd.Series(np.array(micros, "datetime64[us]")).dt.tz_localize("UTC")


class Sessions(StatefulProcessor):
    """Open sessions of a group of users; a timer stands at the end of the one that closes first."""

    def __init__(self, gap: dt.timedelta):
        self.gap = gap // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", _STATE)

    def _closing(self, session: tuple) -> int:
        """The first millisecond in which no event can extend the session."""
        return session[1] // 1000 + self.gap // 1000 + 1

    def _keep(self, users: dict[str, list[tuple]]) -> None:
        """Store the open sessions and wait for the first to close."""
        sessions = [(user, *session) for user, own in users.items() for session in own]
        if not sessions:
            self.open.clear()
            return
        self.open.update((json.dumps(sessions),))
        self.handle.registerTimer(min(self._closing(session) for own in users.values() for session in own))

    def _stored(self) -> defaultdict[str, list[tuple]]:
        users = defaultdict(list)
        if self.open.exists():
            for user, start, last, events, bought, carts in json.loads(self.open.get()[0]):
                users[user].append((start, last, events, bought and tuple(bought), [tuple(c) for c in carts]))
        return users

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        users = self._stored()
        for batch in rows:
            for user, ts, event_id, event_type, page in zip(*(batch[c].tolist() for c in ("user_id", "ts", "event_id", "event_type", "page"))):
                users[user].append((ts, ts, 1, (ts, event_id) if event_type == "purchase" else None,
                                    [(ts, event_id, page)] if event_type == "add_to_cart" else []))
        self._keep({user: merged(sessions, self.gap) for user, sessions in users.items()})
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs()
        users = self._stored()
        self._keep({user: [s for s in sessions if self._closing(s) > now] for user, sessions in users.items()})
        closed = [(user, *s) for user, sessions in users.items() for s in sessions if self._closing(s) <= now]
        if closed:
            user, start, last, events, _, carts = zip(*closed)
            yield pd.DataFrame({"user_id": user, "session_start": _times(start), "session_end": _times([t + self.gap for t in last]), "events": events,
                                "items": [len(c) for c in carts], "first_cart_ts": _times([c[0][0] if c else None for c in carts]),
                                "last_page": pd.Series([c[-1][2] if c else None for c in carts], dtype=object)})


def run_sessions(spark: SparkSession, source: str, out_path: str, checkpoint: str, gap: dt.timedelta = GAP,
                 available_now: bool = True) -> StreamingQuery:
    """Emit each session of known users once, after it has closed, from a folder of site event files.

    Events may come up to ``LATENESS`` after newer ones; repeated event ids count once. A retried batch adds nothing to ``out_path``.
    Events without a user only move the clock.
    """
    events = (spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
              .withWatermark("event_ts", f"{LATENESS.days} days").dropDuplicatesWithinWatermark(["event_id"])
              .where(F.col("user_id").isNotNull())
              .select("user_id", "event_ts", F.unix_micros("event_ts").alias("ts"), "event_id", F.lower(F.trim("event_type")).alias("event_type"), "page"))
    sessions = events.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).groupBy("users").transformWithStateInPandas(Sessions(gap), SESSION, "Append", "EventTime")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # read when the query starts
    try:
        writer = (sessions.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, batch_id: write_batch(batch, out_path, batch_id)))
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        if before is None:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        else:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def heartbeat(events: DataFrame) -> DataFrame:
    """An event without a user, late enough to close every session of ``events``."""
    end = (F.max("event_ts") + F.lit(LATENESS) + F.lit(2 * GAP)).alias("event_ts")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema if f.name not in ("event_ts", "event_id")]
    return events.agg(end).select("event_ts", F.lit("heartbeat").alias("event_id"), *empty).select(events.columns)


def replay_sessions(events: DataFrame, root: str, chunks: int = 4) -> DataFrame:
    """Run the session stream over a stored event table in ingest order, to the end of its last session."""
    spark, source = events.sparkSession, f"{root}/source"
    run = lambda: run_sessions(spark, source, f"{root}/sessions", f"{root}/checkpoint").awaitTermination()
    replay(events, "ingest_ts", source, run, chunks)
    heartbeat(events).write.mode("append").parquet(source)
    run()
    return spark.read.schema(SESSION).parquet(f"{root}/sessions").drop("_batch_id")
