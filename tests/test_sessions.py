"""Keyed session state: abandoned carts against reference SQL, and how the stream restarts. Events are made up but for the given table."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from sparkwright.plans import streams
from sparkwright.streaming.sessions import heartbeat, merged, run_sessions
from tests.oracle import assert_matches

DAY = dt.datetime(2024, 3, 1)
EVENT = "event_id string, event_ts timestamp, user_id string, event_type string, page string"


def test_abandoned_carts(spark, sf):
    assert_matches(streams.site_stream_abandoned_carts(spark, sf), sf, streams.ABANDONED_CARTS_SQL)


def test_sessions_do_not_depend_on_the_order_of_events():
    events = [(0, 0, 1, None, [(0, "a", "/x")]), (5, 5, 1, (5, "b"), []), (9, 9, 1, None, [(9, "c", "/y")]), (20, 20, 1, None, [(20, "d", "/z")])]
    for order in itertools.permutations(events):
        sessions = []
        for event in order:
            sessions = merged([*sessions, event], gap=8)
        assert sessions == [(0, 9, 3, (5, "b"), [(9, "c", "/y")]), (20, 20, 1, None, [(20, "d", "/z")])]


def test_long_sessions_are_merged_in_one_pass():
    """A session of many carts without a purchase: comparisons grow with the events, not with their square."""
    compared = 0

    class Time(int):
        __hash__ = int.__hash__

        def __eq__(self, other):
            nonlocal compared
            compared += 1
            return int(self) == int(other)
    n = 1000
    (session,) = merged([(i, i, 1, None, [(Time(i), f"e{i}", "/")]) for i in range(n)], gap=8)
    assert session[:4] == (0, n - 1, n, None) and len(session[4]) == n
    assert compared < 20 * n


def test_closed_sessions_come_once_and_are_forgotten(spark, tmp_path):
    """The stream restarts after every file, and once more after losing the record of its last batches."""
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))

    def deliver(*events):
        rows = [(f"e{e}", DAY + dt.timedelta(minutes=m), user, "add_to_cart", f"/{e}") for e, m, user in events]
        spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(source)

    def run():
        run_sessions(spark, source, out, checkpoint).awaitTermination()
        return sorted((r.user_id, r.events, r.last_page) for r in spark.read.parquet(out).collect()) if os.path.exists(out) else []
    deliver((1, 0, "u"), (2, 50, "u"), (3, 0, "v"))
    assert run() == []
    deliver((4, 25, "u"), (1, 0, "u"))  # joins both sessions; the other is a repeat
    assert run() == []
    deliver((5, 5 * 24 * 60, "u"))
    deliver((6, 5 * 24 * 60, None))
    closed = [("u", 3, "/2"), ("v", 1, "/3")]
    assert run() == closed
    heartbeat(spark.read.parquet(source)).write.mode("append").parquet(source)
    everything = sorted([*closed, ("u", 1, "/5")])
    assert run() == everything
    for f in sorted((tmp_path / "checkpoint" / "commits").iterdir(), key=lambda f: len(f.name))[-1:]:
        f.unlink()
    assert run() == everything


def test_users_share_few_states(spark, tmp_path):
    """One state for each user would cost several accesses for each of them in every batch."""
    from sparkwright.streaming.sessions import USER_GROUPS
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    rows = [(f"e{i}", DAY, f"u{i}", "view", "/") for i in range(4 * USER_GROUPS)]
    spark.createDataFrame(rows, EVENT).write.parquet(source)
    query = run_sessions(spark, source, out, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    states = [op["customMetrics"]["numValueStateVars"] and op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]
              if op["operatorName"].startswith("transformWithState")]
    assert 0 < max(states) <= 4 * USER_GROUPS - 1
