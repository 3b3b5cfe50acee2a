"""Personal-data jobs: detectors against an independent Python scan; transforms against SQL or
exact properties (round trips, stable tokens, kept intervals)."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import privacy
from tests.oracle import assert_matches

B, E = r"(?<![^\W_])", r"(?![^\W_])"
OCT = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
PY_DETECTORS = [
    ("CREDIT_CARD_NUMBER", B + r"(?:[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}|[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}|[0-9]{16})" + E),
    ("IBAN_CODE", B + r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}" + E),
    ("US_SOCIAL_SECURITY_NUMBER", B + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + E),
    ("EMAIL_ADDRESS", B + r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}" + E),
    ("PHONE_NUMBER", B + r"(?:\+1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}" + E),
    ("IP_ADDRESS", B + rf"(?:{OCT}\.){{3}}{OCT}" + E),
    ("MAC_ADDRESS", B + r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}" + E),
]


def luhn(s):
    d = [int(c) for c in s if c.isdigit()][::-1]
    return sum(x if i % 2 == 0 else (x * 2 - 9 if x * 2 > 9 else x * 2) for i, x in enumerate(d)) % 10 == 0


def iban(s):
    r = s[4:] + s[:4]
    return int("".join(str(int(c, 36)) for c in r)) % 97 == 1


def py_findings(text):
    kept = []
    for t, p in PY_DETECTORS:
        for m in re.finditer(p, text):
            q = m.group(0)
            if t == "CREDIT_CARD_NUMBER" and not luhn(q):
                continue
            if t == "IBAN_CODE" and not iban(q):
                continue
            if any(m.start() < e and s < m.end() for s, e, _, _ in kept):
                continue
            kept.append((m.start(), m.end(), t, q))
    return sorted(kept)


def py_staff(text):
    out = []
    for m in re.finditer(r"EMP-[0-9]{5}(?![0-9])", text):
        before = text[max(0, m.start() - 20):m.start()]
        after = text[m.end():m.end() + 20]
        hot = re.search(r"(?i)(employee|staff|worker|payroll)", before + "\x00" + after)
        out.append((m.start(), m.group(0), "VERY_LIKELY" if hot else "POSSIBLE"))
    return out


@pytest.fixture(scope="module")
def notes(spark, sf):
    return {r.note_id: r.note_text for r in spark.read.parquet(f"{sf}/care_notes.parquet").collect()}


def test_inspect_matches_python_scan(spark, sf, notes):
    got = sorted((r.note_id, r.start, r.info_type, r.quote) for r in privacy.pii_inspect_notes(spark, sf).collect())
    want = sorted((n, s, t, q) for n, txt in notes.items() for s, _, t, q in py_findings(txt))
    assert got == want
    assert {t for _, _, t, _ in got} >= {"EMAIL_ADDRESS", "PHONE_NUMBER"}


def test_staff_ids_match_python_scan(spark, sf, notes):
    got = sorted(tuple(r) for r in privacy.pii_staff_id_hotword(spark, sf).collect())
    want = sorted((n, *x) for n, txt in notes.items() for x in py_staff(txt))
    assert got == want


def test_redact_and_route(spark, sf, notes):
    red = {r.note_id: r.redacted for r in privacy.pii_redact_notes(spark, sf).collect()}
    route = {r.note_id: (r.findings, r.restricted) for r in privacy.pii_route_notes(spark, sf).collect()}
    for n, txt in notes.items():
        spans = sorted([(s, e, t) for s, e, t, _ in py_findings(txt)]
                       + [(s, s + len(q), "EMPLOYEE_ID") for s, q, _ in py_staff(txt)])
        out, pos = [], 0
        for s, e, t in spans:
            if s < pos:
                continue
            out.append(txt[pos:s] + f"[{t}]")
            pos = e
        assert red[n] == "".join(out) + txt[pos:], n
        k = len(py_findings(txt)) + len(py_staff(txt))
        assert route[n] == (k, k > 0)


def test_detectors_on_made_up_text(spark):
    """Made-up note with valid and invalid card numbers, an IBAN, and a staff id near 'payroll'."""
    text = ("card 4111 1111 1111 1111 bad 4111 1111 1111 1112 iban GB82WEST12345698765432 "
            "ssn 123-45-6789 ip 10.0.0.255 mac AA:bb:01:23:45:67 payroll EMP-12345 then, much later in the note, EMP-54321 "
            "call (416) 555-0192 or +1 416.555.0192 é-mail jo.x@mail.example.com émoji 🙂 1.2.3.4")
    df = spark.createDataFrame([(1, text)], "note_id bigint, note_text string")
    got = [(r.start, r.info_type, r.quote) for r in privacy.inspect_notes(df).collect()]
    want = [(s, t, q) for s, _, t, q in py_findings(text)]
    assert sorted(got) == sorted(want)
    types = {t for _, t, _ in got}
    assert types == {"CREDIT_CARD_NUMBER", "IBAN_CODE", "US_SOCIAL_SECURITY_NUMBER", "IP_ADDRESS",
                     "MAC_ADDRESS", "PHONE_NUMBER", "EMAIL_ADDRESS"}
    staff = {r.quote: r.likelihood for r in privacy.staff_id_hotwords(df).collect()}
    assert staff == {"EMP-12345": "VERY_LIKELY", "EMP-54321": "POSSIBLE"}


def test_profile_columns(spark, sf):
    rows = privacy.pii_profile_columns(spark, sf).collect()
    got = {(r.table_name, r.column_name, r.info_type): r.rows_with_finding for r in rows}
    assert got[("customer_contacts", "email", "EMAIL_ADDRESS")] > 0
    contacts = spark.read.parquet(f"{sf}/customer_contacts.parquet").collect()
    n_email = sum(1 for c in contacts if c.email and any(t == "EMAIL_ADDRESS" for _, _, t, _ in py_findings(c.email)))
    assert got[("customer_contacts", "email", "EMAIL_ADDRESS")] == n_email
    assert all(0 < r.share <= 1 for r in rows)


CASES = [
    (privacy.pii_mask_contacts, privacy.PII_MASK_CONTACTS_SQL),
    (privacy.pii_generalize_age, privacy.PII_GENERALIZE_AGE_SQL),
    (privacy.pii_date_shift, privacy.PII_DATE_SHIFT_SQL),
    (privacy.policy_column_view, privacy.POLICY_COLUMN_VIEW_SQL),
    (privacy.policy_row_filter, privacy.POLICY_ROW_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_pseudonyms_are_hmac_and_reversible(spark, sf):
    contacts = spark.read.parquet(f"{sf}/customer_contacts.parquet")
    out = privacy.pseudonymize_contacts(contacts).join(contacts.select("contact_id", "email"), "contact_id")
    rows = out.withColumn("back", privacy.decrypt_email(F.col("email_cipher"))).collect()
    by_norm = {}
    for r in rows:
        norm = (r.email or "").strip().lower() or None
        want = hmac.new(b"k1", norm.encode(), hashlib.sha256).hexdigest() if norm else None
        assert r.email_token == want
        assert r.back == norm
        if norm:
            assert by_norm.setdefault(norm, r.email_cipher) == r.email_cipher


def test_policy_views(spark, sf):
    full = privacy.policy_column_view(spark, sf, role="privacy_officer")
    assert full.where("email is not null").count() > 0
    assert privacy.policy_row_filter(spark, sf, groups=[]).count() == 0
    none = privacy.policy_row_filter(spark, sf, groups=["admin"])
    assert none.count() == 0
    eu = privacy.policy_row_filter(spark, sf, groups=["europe_team", "brand_b_team"]).collect()
    assert all(r.brand_id == "brand_b" or r.country_code in ("GB", "DE", "FR") for r in eu)


def test_erasure_rewrites_only_touched_partitions(spark, sf, tmp_path):
    import os
    contacts = spark.read.parquet(f"{sf}/customer_contacts.parquet")
    path = str(tmp_path / "contacts")
    contacts.write.partitionBy("brand_id").parquet(path)
    b_files = sorted(os.listdir(os.path.join(path, "brand_id=brand_b")))
    # Subjects picked for the test: brand A customers whose id ends in 3.
    tomb = (contacts.where("brand_id = 'brand_a' and source_customer_id like '%3'")
            .select(F.col("source_customer_id").alias("subject_id")))
    rep = privacy.erase_subjects(spark, {"customer_contacts": (
        path, "brand_id", F.when(F.col("brand_id") == "brand_a", F.col("source_customer_id")))},
        tomb, str(tmp_path / "tombstones")).first()
    assert rep.rows_removed > 0 and rep.listed_remaining == 0
    assert rep.rows_after == rep.rows_before - rep.rows_removed
    assert sorted(os.listdir(os.path.join(path, "brand_id=brand_b"))) == b_files


def test_routed_notes_are_written_once_each(spark, tmp_path):
    notes = spark.createDataFrame([(1, "write to ann@example.com"), (2, "all fine"), (3, None), (2, "all fine")], "note_id bigint, note_text string")
    closed, shared = str(tmp_path / "closed"), str(tmp_path / "shared")
    privacy.write_routed_notes(notes, closed, shared)
    assert [r.note_id for r in spark.read.parquet(closed).collect()] == [1]
    assert sorted(r.note_id for r in spark.read.parquet(shared).collect()) == [2, 2, 3]
