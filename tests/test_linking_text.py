"""Identity linking against union-find, trends and weekly change against SQL, notes jobs."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import notes, retail
from tests.oracle import assert_matches


def test_identity_link_matches_union_find(spark, sf):
    rows = spark.read.parquet(f"{sf}/customer_contacts.parquet").collect()
    key = lambda r: hashlib.sha256(f"{r.brand_id}|{r.source_customer_id}".encode()).hexdigest()
    ids = {}
    for r in rows:
        k = key(r)
        ids.setdefault(k, set())
        e = (r.email or "").strip().lower()
        if e:
            ids[k].add("e" + e)
        d = re.sub(r"[^0-9]", "", r.phone or "")
        if len(d) == 11 and d.startswith("1"):
            d = d[1:]
        if len(d) == 10:
            ids[k].add("p" + d)
    holders = {}
    for k, s in ids.items():
        for i in s:
            holders.setdefault(i, set()).add(k)
    parent = {k: k for k in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, ks in holders.items():
        if len(ks) > 3:
            continue
        ks = sorted(ks)
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for k in ids:
        comp.setdefault(find(k), []).append(k)
    want = {}
    for members in comp.values():
        for k in members:
            want[k] = (min(members), len(members))
    got = {r.customer_key: (r.person_key, r.person_size) for r in retail.retail_identity_link(spark, sf).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_linked_mart_flags_follow_persons(spark, sf):
    rows = retail.retail_customer_360_linked(spark, sf).collect()
    by_person = {}
    for r in rows:
        by_person.setdefault(r.person_key, set()).add(r.brand_id)
    for r in rows:
        assert r.total_brands_shopped == len(by_person[r.person_key])
        assert r.cross_brand_flag == (r.total_brands_shopped > 1)


@pytest.mark.parametrize("job,sql", [(retail.brand_revenue_trend, retail.BRAND_REVENUE_TREND_SQL),
                                     (retail.brand_weekly_change, retail.BRAND_WEEKLY_CHANGE_SQL),
                                     (notes.care_note_word_counts, notes.CARE_NOTE_WORD_COUNTS_SQL)],
                         ids=["trend", "weekly_change", "word_counts"])
def test_against_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def test_classify_every_note(spark, sf):
    out = notes.care_note_classify(spark, sf)
    n = spark.read.parquet(f"{sf}/care_notes.parquet").count()
    rows = out.collect()
    assert len(rows) == n and len({r.note_id for r in rows}) == n
    assert {r.result.sentiment for r in rows} <= {"negative", "neutral", "positive"}


def test_trained_tags_beat_keywords_and_the_most_frequent_tag(spark, data_root):
    """Scored on tagged notes that the training did not see."""
    folder = f"{data_root}/sf0.1"
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("care_notes", "care_note_labels")]
    tagged = notes.tagged_notes(*tables)
    trained, keywords = notes.care_note_classify(spark, folder).cache(), notes.classify_notes(tables[0])
    for target, least in (("topic", 0.85), ("sentiment", 0.75)):
        held_out = tagged.where("held_out").where(F.col(target).isNotNull())
        most_frequent = held_out.groupBy(target).count().agg(F.max("count")).first()[0] / held_out.count()
        found = notes.accuracy(trained, tagged, target)
        print(target, found, notes.accuracy(keywords, tagged, target), most_frequent)
        assert found > max(least, notes.accuracy(keywords, tagged, target) + 0.1, most_frequent + 0.1)
