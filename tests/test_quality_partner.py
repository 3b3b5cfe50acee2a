"""Quality checks against reference SQL; partner JSON handling against a brute-force validator."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sparkwright.plans import partner, quality
from tests.oracle import assert_matches

CASES = [
    (quality.dq_brand_a_checks, quality.DQ_BRAND_A_CHECKS_SQL),
    (quality.dq_alerts, quality.DQ_ALERTS_SQL),
    (quality.dq_freshness_by_source, quality.DQ_FRESHNESS_BY_SOURCE_SQL),
    (quality.dq_volume_anomaly, quality.DQ_VOLUME_ANOMALY_SQL),
    (quality.dq_line_item_accuracy, quality.DQ_LINE_ITEM_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_against_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_suite_gates_and_keeps_failures(spark, sf, tmp_path):
    from pyspark.sql import functions as F
    from sparkwright.operators.quality import QualityGateError, run_suite
    a = spark.read.parquet(f"{sf}/brand_a_orders.parquet")
    res, bad = str(tmp_path / "results"), str(tmp_path / "failing")
    with pytest.raises(QualityGateError):
        run_suite(spark, a, quality.brand_a_rules(), quality.BRAND_A_TABLE, quality.AS_OF, res, bad,
                  {"validity_amount_channel": quality.bad_amount_or_channel()}, fresh_ts="transaction_ts")
    assert spark.read.parquet(res).count() == 5
    assert spark.read.parquet(bad).where(F.array_contains("failed_checks", "validity_amount_channel")).count() > 0


# --- brute-force partner schema, written independently of the Spark code -------------------------

KNOWN = ["order_id", "amount", "customer_id", "channel", "event_ts"]


def _obj(payload):
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _error(o):
    if o is None:
        return "invalid JSON"
    for k in ("order_id", "amount", "customer_id"):
        if o.get(k) is None:
            return f"missing {k}"
    if not isinstance(o["order_id"], str):
        return "order_id type"
    if not _num(o["amount"]):
        return "amount type"
    if o["amount"] < 0:
        return "amount minimum"
    if not isinstance(o["customer_id"], str):
        return "customer_id type"
    if "channel" in o and o["channel"] not in ("PHYSICAL", "DIGITAL"):
        return "channel enum"
    return None


@pytest.fixture(scope="module")
def raw_rows(spark, sf):
    rows = spark.read.parquet(f"{sf}/partner_orders_raw.parquet").collect()
    return {r.delivery_id: r for r in rows}


def test_validate_route_matches_brute_force(spark, sf, raw_rows):
    got = {r.delivery_id: (r.valid, r.error) for r in partner.partner_validate_route(spark, sf).collect()}
    assert set(got) == set(raw_rows)
    for d, r in raw_rows.items():
        e = _error(_obj(r.payload))
        assert got[d] == (e is None, e), (d, r.payload)


def test_raw_extras_round_trip(spark, sf, raw_rows):
    got = {r.delivery_id: r for r in partner.partner_raw_extras(spark, sf).collect()}
    objs = {d: _obj(r.payload) for d, r in raw_rows.items()}
    assert set(got) == {d for d, o in objs.items() if o is not None}
    for d, row in got.items():
        o = objs[d]
        extras = {k: v for k, v in o.items() if k not in KNOWN}
        assert (json.loads(row.raw_extras) if row.raw_extras else {}) == extras, d
        assert row.order_id == (o.get("order_id") if isinstance(o.get("order_id"), str) else None)
        assert row.amount == (float(o["amount"]) if _num(o.get("amount")) else None)


def test_schema_drift_counts(spark, sf, raw_rows):
    from collections import Counter
    want = Counter()
    for r in raw_rows.values():
        o = _obj(r.payload)
        if o is None:
            continue
        day = r.received_ts.astimezone(dt.timezone.utc).date() if r.received_ts.tzinfo else r.received_ts.date()
        for k in set(o) - set(KNOWN):
            want[(day, r.partner, k, "new")] += 1
        for k in set(KNOWN) - set(o):
            want[(day, r.partner, k, "missing")] += 1
    got = {(r.day, r.partner, r.key, r.kind): r.records for r in partner.partner_schema_drift(spark, sf).collect()}
    assert got == dict(want)


def test_dead_letter_replay(spark, sf, raw_rows):
    got = {r.delivery_id: (r.recovered, r.error) for r in partner.partner_dead_letter_replay(spark, sf).collect()}
    want = {}
    for d, r in raw_rows.items():
        o = _obj(r.payload)
        if o is None or _error(o) is None:
            continue
        o = dict(o)
        if "customer_id" not in o and "customerId" in o:
            o["customer_id"] = o.pop("customerId")
        a = o.get("amount")
        if isinstance(a, str):
            import re
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", a):
                o["amount"] = float(a)
        if _num(o.get("customer_id")):
            o["customer_id"] = str(o["customer_id"])
        e = _error(o)
        want[d] = (e is None, e)
    assert got == want
    assert any(v[0] for v in got.values())


def test_contract_view(spark, sf):
    rows = partner.partner_contract_view(spark, sf).collect()
    assert rows and all(r.amount > 0 for r in rows)
    assert all(r.channel is not None for r in rows)


def test_routed_and_replayed_records_add_up(spark, tmp_path):
    """Every dead letter is recovered or stays one. The payloads are made up for the test."""
    good = '{"order_id": "1", "amount": 2, "customer_id": "c"}'
    payloads = [good, good.replace("customer_id", "customerId"), good.replace("2", '"2"'), good.replace("2", "-2"), '{"order_id": ', "null"]
    raw = spark.createDataFrame([(str(i), dt.datetime(2024, 3, 1), "p", "1", t) for i, t in enumerate(payloads)],
                                "delivery_id string, received_ts timestamp, partner string, schema_version string, payload string")
    orders, dead = str(tmp_path / "orders"), str(tmp_path / "dead")
    partner.route(spark, raw, orders, dead)
    assert [r.delivery_id for r in spark.read.parquet(orders).collect()] == ["0"]
    before = spark.read.parquet(dead)
    assert before.count() == 5
    partner.replay(spark, before, str(tmp_path / "recovered"), dead)
    recovered = {r.delivery_id for r in spark.read.parquet(str(tmp_path / "recovered")).collect()}
    left = {r.delivery_id: r.payload for r in spark.read.parquet(dead).collect()}
    assert recovered == {"1", "2"} and left == {k: payloads[int(k)] for k in "345"}
