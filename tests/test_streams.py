"""Stream jobs against an independent Python pass over the same messages (sf0.001)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sparkwright.streaming import pos
from sparkwright.streaming.seen_ids import SeenIds
from sparkwright.plans import streams

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _strict(s):
    def bad(x):
        raise ValueError(x)
    try:
        v = json.loads(s, parse_constant=bad)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def expected(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/pos_messages.parquet").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (_utc(r.publish_ts), r.data)):
        first.setdefault(r.message_id, r)
    valid, dead = {}, {}
    for mid, r in first.items():
        o = _strict(r.data[1:] if r.data.startswith("﻿") else r.data)
        err = None
        if o is None:
            err = "invalid JSON"
        else:
            for k in ("order_id", "cust_id", "amount_usd", "transaction_ts", "channel"):
                if o.get(k) is None:
                    err = f"Missing required field: {k}"
                    break
            if err is None and not _num(o["amount_usd"]):
                err = "amount_usd must be a number"
            elif err is None and o["amount_usd"] <= 0:
                err = "amount_usd must be positive"
            elif err is None and _ts(o["transaction_ts"]) is None:
                err = "invalid transaction_ts"
        if err:
            dead[mid] = (err, r.data, _utc(r.publish_ts))
            continue
        ts = _ts(o["transaction_ts"])
        disc = o.get("discount_pct")
        keep = Decimal(1) - (Decimal(str(disc)) if _num(disc) else Decimal(0))
        amt = (Decimal(str(o["amount_usd"])) * keep).quantize(Decimal("0.01"), ROUND_HALF_UP)
        wstart = dt.datetime.fromtimestamp(int(ts.timestamp()) // 300 * 300, UTC)
        ck = hashlib.sha256(f"brand_a|{o['cust_id']}".encode()).hexdigest()
        valid[mid] = dict(ts=ts, amount=amt, store=o.get("store_id"), window=wstart, customer=ck,
                          channel=o["channel"], publish=_utc(r.publish_ts), raw=o)
    return valid, dead


@pytest.fixture(scope="module")
def want(spark, tiny):
    return expected(spark, tiny)


def test_odd_tables_orders_late_and_windows(spark, odd):
    valid, dead = expected(spark, odd)
    got = {r.message_id: r.amount_usd for r in streams.pos_stream_orders(spark, odd).collect()}
    assert got == {m: v["amount"] for m, v in valid.items()}
    d = {r.message_id: r.error for r in streams.pos_stream_dead_letters(spark, odd).collect()}
    assert d == {m: x[0] for m, x in dead.items()}
    late, _ = _late_split(valid)
    assert {r.message_id: r.lateness_seconds for r in streams.pos_stream_late_rows(spark, odd).collect()} == late


def test_orders_and_dead_letters(spark, tiny, want):
    valid, dead = want
    got = {r.message_id: r for r in streams.pos_stream_orders(spark, tiny).collect()}
    assert set(got) == set(valid)
    for mid, v in valid.items():
        g = got[mid]
        assert g.amount_usd == v["amount"] and _utc(g.event_ts) == v["ts"] and _utc(g.window_start) == v["window"]
        assert g.customer_key == v["customer"] and g.store_key == v["store"]
    d = {r.message_id: (r.error, r.raw_message, _utc(r.received_ts))
         for r in streams.pos_stream_dead_letters(spark, tiny).collect()}
    assert d == dead


def _late_split(valid):
    order = sorted(valid.items(), key=lambda kv: (kv[1]["publish"], kv[0]))
    hwm, late, kept = None, {}, {}
    for mid, v in order:
        if hwm is not None and v["window"] + dt.timedelta(minutes=7) <= hwm:
            late[mid] = int((hwm - v["window"]).total_seconds() // 1 - 300)
        else:
            kept[mid] = v
        hwm = v["ts"] if hwm is None else max(hwm, v["ts"])
    return late, kept


def test_late_rows_and_window_revenue(spark, tiny, want):
    valid, _ = want
    late, kept = _late_split(valid)
    got_late = {r.message_id: r.lateness_seconds for r in streams.pos_stream_late_rows(spark, tiny).collect()}
    assert got_late == late
    agg = defaultdict(lambda: [0, Decimal(0), set()])
    for v in kept.values():
        a = agg[(v["window"], v["store"])]
        a[0] += 1
        a[1] += v["amount"]
        a[2].add(v["customer"])
    got = {(_utc(r.window_start), r.store_key): (r.orders, r.revenue_usd, r.customers)
           for r in streams.pos_stream_window_revenue(spark, tiny).collect()}
    assert got == {k: (a[0], a[1], len(a[2])) for k, a in agg.items()}


def test_running_totals_and_sliding(spark, tiny, want):
    valid, _ = want
    tot = defaultdict(lambda: [0, Decimal(0), None])
    for v in valid.values():
        t = tot[v["customer"]]
        t[0] += 1
        t[1] += v["amount"]
        t[2] = v["ts"] if t[2] is None else max(t[2], v["ts"])
    got = {r.customer_key: (r.orders, r.revenue_usd, _utc(r.last_event_ts))
           for r in streams.pos_stream_running_totals(spark, tiny).collect()}
    assert got == {k: tuple(t) for k, t in tot.items()}
    slide = defaultdict(lambda: [0, Decimal(0)])
    for v in valid.values():
        for s in (v["window"], v["window"] - dt.timedelta(minutes=5)):
            slide[(s, v["channel"])][0] += 1
            slide[(s, v["channel"])][1] += v["amount"]
    got = {(_utc(r.window_start), r.channel): (r.orders, r.revenue_usd)
           for r in streams.pos_stream_sliding_revenue(spark, tiny).collect()}
    assert got == {k: tuple(a) for k, a in slide.items()}


def test_alerts_filter_and_panes(spark, tiny, want):
    valid, _ = want
    alerts = {mid for mid, v in valid.items()
              if v["raw"]["amount_usd"] > 10000 and isinstance(v["raw"].get("country_code"), str)
              and isinstance(v["raw"].get("home_country"), str) and v["raw"]["country_code"] != v["raw"]["home_country"]}
    assert {r.message_id for r in streams.pos_stream_high_value_alerts(spark, tiny).collect()} == alerts
    msgs = spark.read.parquet(f"{tiny}/pos_messages.parquet").collect()
    purchases = sorted(r.message_id for r in msgs if r.attributes.event_type == "purchase")
    assert sorted(r.message_id for r in streams.pos_stream_attribute_filter(spark, tiny).collect()) == purchases
    panes = defaultdict(int)
    for r in streams.pos_stream_discarding_panes(spark, tiny).collect():
        panes[(_utc(r.window_start), r.store_key)] += r.orders
    totals = defaultdict(int)
    for v in valid.values():
        totals[(v["window"], v["store"])] += 1
    assert dict(panes) == dict(totals)


def test_count_trigger_panes(spark, tiny, want):
    valid, _ = want
    _, kept = _late_split(valid)
    total = defaultdict(lambda: [0, 0.0])
    for v in kept.values():
        t = total[(v["store"] or "WEB", v["window"])]
        t[0] += 1
        t[1] += float(v["amount"])
    panes = defaultdict(list)
    for r in streams.pos_stream_count_trigger(spark, tiny, min_rows=2).collect():
        panes[r.pane].append(((r.store_key, _utc(r.window_start)), r.orders, r.revenue_usd))
    final = {k: (n, s) for k, n, s in panes["FINAL"]}
    assert len(final) == len(panes["FINAL"]) and set(final) == set(total)  # one final pane each
    assert all(final[k][0] == n and abs(final[k][1] - s) < 1e-6 for k, (n, s) in total.items())
    early = {k: n for k, n, _ in panes["EARLY"]}
    assert len(early) == len(panes["EARLY"]) and set(early) == {k for k, (n, _) in total.items() if n >= 2}
    assert all(2 <= n <= total[k][0] for k, n in early.items())


def test_risk_scores_are_not_broadcast_in_every_batch(spark, tmp_path, capsys):
    """The sale and the score are made up."""
    now = dt.datetime(2024, 3, 1)
    orders, out = str(tmp_path / "orders"), str(tmp_path / "out")
    spark.sql("SELECT 'm1' AS message_id, sha2('brand_a|7', 256) AS customer_key, TIMESTAMP '2024-03-01' AS event_ts, 5.00 AS amount_usd").write.parquet(orders)
    scores = spark.createDataFrame([("7", 0.9, now)], "source_customer_id string, risk_score double, scored_ts timestamp")
    query = streams.run_risk_route(spark, orders, scores, out, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [(r.message_id, r.risk_score, r.route) for r in spark.read.parquet(out).collect()] == [("m1", 0.9, "follow_up")]


def test_site_stream_sessions_equal_batch(spark, tiny):
    from sparkwright.plans.site import site_sessionize
    got = streams.site_stream_sessions(spark, tiny)
    batch = site_sessionize(spark, tiny).selectExpr(
        "user_id", "session_start", "session_end + INTERVAL 30 MINUTES AS session_end", "events")
    key = lambda r: (r.user_id, _utc(r.session_start), _utc(r.session_end), r.events)
    assert sorted(map(key, got.collect())) == sorted(map(key, batch.collect()))


def test_restart_resumes_without_loss_or_duplicates(spark, tiny, want, tmp_path):
    """Run on the first half of the messages, then add the rest and restart from the checkpoint."""
    from pyspark.sql import functions as F
    valid, dead = want
    msgs = spark.read.parquet(f"{tiny}/pos_messages.parquet")
    t = msgs.select(F.percentile(F.unix_micros("publish_ts"), 0.5)).first()[0]
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    msgs.where(F.unix_micros("publish_ts") <= t).write.parquet(src)
    args = (src, f"{out}/orders", f"{out}/dead", f"{out}/ckpt")
    pos.run_pipeline(spark, *args).awaitTermination()
    msgs.where(F.unix_micros("publish_ts") > t).write.mode("append").parquet(src)
    pos.run_pipeline(spark, *args).awaitTermination()
    pos.run_pipeline(spark, *args).awaitTermination()  # nothing new: no change
    orders = spark.read.parquet(f"{out}/orders").select("message_id").collect()
    dead_rows = spark.read.parquet(f"{out}/dead").select("message_id").collect()
    assert sorted(r.message_id for r in orders) == sorted(valid)
    assert sorted(r.message_id for r in dead_rows) == sorted(dead)


def test_redelivery_is_dropped_however_late(spark, tmp_path):
    """Message ids are made up for the test; the second batch comes a month after the first."""
    import datetime as dt

    def batch(day, *ids):
        return spark.createDataFrame([(i, dt.datetime(2024, day, 1), "x") for i in ids], "message_id string, publish_ts timestamp, data string")
    seen = SeenIds(spark, str(tmp_path / "seen"))
    assert {r.message_id for r in pos.first_copies(batch(1, "a", "b"), seen, 0).collect()} == {"a", "b"}
    for _ in range(2):  # a retried batch gives the same rows
        assert {r.message_id for r in pos.first_copies(batch(2, "b", "c"), seen, 1).collect()} == {"c"}


def test_retried_upstream_batch_leaves_totals_unchanged(spark, tiny, tmp_path):
    """The pipeline loses the record of its last batch and runs it again while another stream reads its orders."""
    src, orders, ckpt = str(tmp_path / "src"), str(tmp_path / "orders"), tmp_path / "ckpt"
    spark.read.parquet(f"{tiny}/pos_messages.parquet").write.parquet(src)

    def totals():
        pos.run_pipeline(spark, src, orders, str(tmp_path / "dead"), str(ckpt)).awaitTermination()
        streams.run_customer_totals(spark, orders, str(tmp_path / "totals"), str(tmp_path / "ckpt2")).awaitTermination()
        latest = pos.latest_version(spark.read.parquet(str(tmp_path / "totals")), ["customer_key"])
        return sorted((r.customer_key, r.orders, r.revenue_usd) for r in latest.collect())
    first = totals()
    for f in (ckpt / "commits").iterdir():
        f.unlink()
    assert first and totals() == first
    assert (ckpt / "commits" / "0").exists()  # the batch did run again


def test_replay_keeps_rows_without_a_time(spark, tmp_path):
    """Made-up rows: each range is seen whole and in order, those without a time with the last one."""
    from sparkwright.sources.replay import replay
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, 1 + i) if i < 9 else None) for i in range(10)], "i int, t timestamp")
    path, seen = str(tmp_path / "src"), []
    replay(rows.repartition(5), "t", path, lambda: seen.append({r.i for r in spark.read.parquet(path).collect()}), chunks=3)
    assert len(seen) == 3 and seen[0] < seen[1] < seen[2] == set(range(10))
    assert all(s == set(range(len(s))) for s in seen)


def test_click_join_matches_late_rows(spark, tmp_path):
    """Sales and clicks are made up: one sale comes 45 minutes late and one click three days late."""
    from sparkwright.sources.replay import replay
    start = dt.datetime(2024, 3, 1, 12)

    def sale(i, at, published):
        data = json.dumps({"order_id": f"o{i}", "cust_id": i, "amount_usd": 5, "transaction_ts": at.isoformat() + "Z", "channel": "x"})
        return (f"m{i}", published, ("purchase", None, None), data)
    sales = [sale(i, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i)) for i in range(1, 60)]
    sales.append(sale(60, start + dt.timedelta(minutes=14), start + dt.timedelta(minutes=59, seconds=30)))
    sales.append(sales[0])
    clicks = [(f"e{i}", f"u_{i:07d}", start + dt.timedelta(minutes=14 if i == 60 else i + (i % 3) * 6), " Purchase", "/p") for i in range(1, 61)]
    msgs, events, out = (str(tmp_path / n) for n in ("msgs", "events", "out"))
    event_schema = "event_id string, user_id string, event_ts timestamp, event_type string, page string"
    spark.createDataFrame(clicks[1:], event_schema).write.parquet(events)
    links = spark.createDataFrame([(f"u_{i:07d}", str(i)) for i in range(1, 61)] + [("u_9999998", None)], "user_id string, source_customer_id string")
    run = lambda: streams.run_order_click_join(spark, msgs, events, links, out, str(tmp_path / "ckpt")).awaitTermination()
    replay(spark.createDataFrame(sales, pos.MESSAGE_SCHEMA), "publish_ts", msgs, run)
    newer = [("e98", "u_9999999", start + dt.timedelta(days=3), "purchase", "/p")]
    for late in (newer, clicks[:1]):
        spark.createDataFrame(late, event_schema).write.mode("append").parquet(events)
        run()
    got = sorted((r.message_id, r.event_id) for r in spark.read.parquet(out).collect())
    assert got == sorted((f"m{i}", f"e{i}") for i in range(1, 61) if i == 60 or i % 3 < 2)


def test_risky_sales_are_routed_to_follow_up(spark, tiny, want):
    """Every sale keeps its customer's score; scores above 0.8 decide the route."""
    valid, _ = want
    scores = {hashlib.sha256(f"brand_a|{r.source_customer_id}".encode()).hexdigest(): r.risk_score
              for r in spark.read.parquet(f"{tiny}/customer_risk_scores.parquet").collect()}
    found = {r.message_id: (r.risk_score, r.route) for r in streams.pos_stream_risk_route(spark, tiny).collect()}
    risk = {mid: scores.get(v["customer"]) for mid, v in valid.items()}
    assert found == {mid: (s, "follow_up" if s is not None and s > 0.8 else "normal") for mid, s in risk.items()}
    assert {route for _, route in found.values()} == {"follow_up", "normal"}


def test_click_join_on_linked_customers(spark, sf, tmp_path):
    """The given tables link site users to till customers: pairs within ten minutes, against a batch computation."""
    links = {}
    for r in spark.read.parquet(f"{sf}/site_user_links.parquet").collect():
        links.setdefault(r.source_customer_id, []).append(r.user_id)
    clicks = defaultdict(list)
    for e in {r.event_id: r for r in spark.read.parquet(f"{sf}/site_events.parquet").collect()}.values():
        if e.event_type.strip().lower() == "purchase":
            clicks[e.user_id].append((e.event_id, _utc(e.event_ts)))
    valid, _ = expected(spark, sf)
    near = {(mid, event) for mid, v in valid.items() for user in links.get(str(int(v["raw"]["cust_id"])), []) for event, at in clicks[user]
            if abs(at - v["ts"]) <= dt.timedelta(minutes=10)}
    found = {(r.message_id, r.event_id) for r in streams.site_stream_order_click_join(spark, sf).collect()}
    assert near and found == near
