"""Main text of pages and licence wording. The small pages and texts are made up for the test."""

from __future__ import annotations

import html
import os
import re

from pyspark.sql import functions as F

from sparkwright.llm.license_texts import LONG_MENTIONS, MENTIONS, NOTICES, OPENINGS
from sparkwright.llm.licenses import document_licenses, license_scan
from sparkwright.llm.page_text import main_text, page_lines, page_main_text, shared_lines


def test_articles_of_all_pages(spark, sf):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(sf, "pages.parquet")).collect()}
    rows = page_main_text(spark, sf).collect()
    assert len(rows) == len(pages)
    for r in rows:
        body = re.search("<article>(.*?)(</article>|$)", pages[r.page_id].html, re.S)[1]
        blocks = re.sub("</?(p|h1|br)>", "\0", body)
        text = " ".join(html.unescape(re.sub("<[^>]*>", "", blocks)).replace("\0", " ").split())
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, text, len(text))


def test_structure_of_a_page():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">We use <div>cookies</div></div>
    <main><h1>Head &amp; tail</h1><p>One<b>two</b>&nbsp;three<p>a &lt; b<script>if (a<b) "</p>"</script><ul><li class="ad">Buy<li>Item</ul>
    <section id=comments><p>First!</section><form>Search</form></main><footer>Bye</footer></body>"""
    assert page_lines(page) == (True, ["Head & tail", "Onetwo three", "a < b", "Item"])
    assert page_lines("") == (False, []) and page_lines("<p>open <b") == (False, ["open <b"])
    assert page_lines("plain < text") == (False, ["plain < text"])


def _page(text):
    return f"<div>Welcome to the site</div><p>{text}</p><div>All rights reserved</div>"


def test_unmarked_pages_lose_what_neighbours_share(spark):
    rows = [(1, "http://a/x/1", _page("first text")), (2, "http://a/x/2", _page("second text")), (3, "http://b/", _page("other host")),
            (4, None, None), (5, "http://c/1", "<p>copy</p>"), (6, "http://c/1", "<p>copy</p>"), (None, "http://d", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.id: r.text for r in main_text(pages).collect()}
    assert found == {1: "first text", 2: "second text", 3: "Welcome to the site other host All rights reserved", 4: "", 5: "copy", 6: "copy", None: ""}
    assert main_text(pages.where("false")).count() == 0


def test_marked_pages_lose_articles_that_neighbours_share(spark):
    """Teasers are marked as articles too; a page that is a copy of its neighbour stays whole."""
    def page(text):
        return f"<main><article><h1>{text}</h1><p>Told at length</article><article>Most read: <p>ten cats</article></main>"
    rows = [(1, "http://a/x/1", page("First")), (2, "http://a/x/2", page("Second")), (2, "http://a/x/2", page("Second")),
            (3, "http://b/1", page("Copy")), (4, "http://b/2", page("Copy")), (5, "http://c/", page("Alone"))]
    found = sorted((r.id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    second, whole = (2, "Second Told at length"), "Told at length Most read: ten cats"
    assert found == [(1, "First Told at length"), second, second, (3, f"Copy {whole}"), (4, f"Copy {whole}"), (5, f"Alone {whole}")]


def test_result_does_not_depend_on_partitions(spark):
    pages = spark.createDataFrame([(i, f"http://a/x/{i:03d}", _page(f"text {i}")) for i in range(40)], "page_id long, url string, html string")
    for partitions in ("1", "8", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert {r.id: r.text for r in main_text(pages).collect()} == {i: f"text {i}" for i in range(40)}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_articles_keep_sections_with_furniture_words():
    page = """<article><div class="article-header"><h1>Title</h1></div><section id="related-work">Others tried</section><div class="post share-buttons">Share</div>
    <div class="comment-list">First!</div><div class="header">Part two</div><p>End</p></article>"""
    assert page_lines(page) == (True, ["Title", "Others tried", "Part two", "End"])


def test_differencing_finds_the_articles_of_the_given_pages_without_their_marks(spark, sf):
    """With the article tags taken out, what is left of a page still holds its article."""
    pages = spark.read.parquet(os.path.join(sf, "pages.parquet"))
    marked = {r.id: r.text for r in main_text(pages).collect()}
    bare = {r.id: r.text for r in main_text(pages.withColumn("html", F.regexp_replace("html", "</?(article|main)[^>]*>", ""))).collect()}
    kept = sum(len(set(marked[i].split()) & set(bare[i].split())) for i in marked) / sum(len(set(t.split())) for t in marked.values())
    extra = sum(len(set(bare[i].split()) - set(marked[i].split())) for i in marked) / sum(len(set(t.split())) for t in bare.values())
    print("kept", kept, "extra", extra)
    assert kept > 0.9 and extra < 0.1


def test_common_subsequence():
    assert shared_lines(list("abcbd"), list("xbcdb")) == ({1, 2, 4}, {1, 2, 3})
    assert shared_lines([], ["a"]) == (set(), set())


def test_known_mentions_are_found_in_the_documents(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet")).collect()
    want = {(d.doc_id, name) for d in docs for name, text in MENTIONS.items() if text in d.text}
    rows = document_licenses(spark, sf).collect()
    assert want and {(r.doc_id, r.license) for r in rows} == want
    texts = {d.doc_id: d.text for d in docs}
    assert all(texts[r.doc_id][r.start:r.end] in MENTIONS[r.license] for r in rows)


def test_changed_and_odd_wording(spark):
    changed = NOTICES["MIT"].replace("copies of the Software", "copies of the great Software").replace("TORT", "wrong")
    rows = [(1, "é 😀 " + changed + " end " + NOTICES["ISC"]), (2, None), (3, ""), (4, "permission is hereby"), (5, NOTICES["Apache-2.0"] * 2),
            (None, MENTIONS["MIT"]), (6, "word " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("clash"))
    found = license_scan(docs).orderBy("id", "start").collect()
    assert [(r.id, r.license, r.wording) for r in found] == [(None, "MIT", "mention"), (1, "MIT", "notice"), (1, "ISC", "notice"),
                                                             (5, "Apache-2.0", "notice"), (5, "Apache-2.0", "notice")]
    first = found[1]
    assert rows[0][1][first.start:first.end] == changed.rstrip(".") and 0.98 < first.coverage < 1
    assert license_scan(docs.where("false")).count() == 0


def test_variants_of_a_licence_are_told_apart(spark):
    texts = [(name, text) for kind in (NOTICES, OPENINGS, MENTIONS, LONG_MENTIONS) for name, text in kind.items()]
    texts += [("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
              ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), (None, "Licensed under CC BY 3.0."),
              ("GPL-2.0-or-later", NOTICES["GPL-3.0-or-later"].replace("version 3", "version 2"))]
    docs = spark.createDataFrame([(i, f"Some words before. {text} Some words behind.") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {}
    for r in license_scan(docs).collect():
        found.setdefault(r.id, []).append(r.license)
    assert {i: found.get(i) for i in range(len(texts))} == {i: name and [name] for i, (name, _) in enumerate(texts)}
