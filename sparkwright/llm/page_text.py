"""Main text of web pages, by structure and by differencing pages with their nearest URL.

A page becomes lines of text, one per block. Elements that never hold main text (menus, headers,
footers, forms, adverts, comments and the like, by tag, role or class) go. If the page marks articles,
its parts are those articles, each one whole; else they are its lines. Every page is then laid beside the
page of its host with the nearest path, their parts are aligned by longest common subsequence, and what
both share is template (the teasers beside an article, say), unless the page has nothing of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from html import unescape
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

# Elements without main text; those whose content is not markup; those that end a line of text.
ASIDE = frozenset("nav header footer aside form button select dialog menu noscript template iframe svg object canvas audio video".split())
RAW = frozenset("script style title textarea xmp".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IMPLIED_END = frozenset("li p dd dt td th tr option".split())
# Words of class and id names, and roles, that mark page furniture.
FURNITURE = frozenset("""ad ads advert advertisement adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor
sponsored subscribe toolbar widget""".split())
# Inside an article, a name such as "article-header" or "related-work" may hold main text: there, besides words
# of furniture, a furniture name has only words that say nothing about the content. Headers hold the title.
PLAIN = frozenset("area bar block bottom box button buttons container form inner links list outer reader section signup site slot thread top user wrap wrapper".split())
IN_ARTICLE = FURNITURE - frozenset("header masthead".split())
ROLES = frozenset("banner complementary contentinfo navigation search dialog alert".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_OUTLINE = "page binary, id long, url string, parts array<long>"
_PARTS = "page binary, id long, url string, parts array<string>"


def _furniture(attributes: str, in_article: bool = False) -> bool:
    for name, a, b, c in _NAMES.findall(attributes):
        name, value = name.lower(), (a or b or c).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name in ("class", "id"):
            if in_article:
                names = [set(re.split("[_-]+", n)) for n in value.split()]
                if any(n & IN_ARTICLE and n <= IN_ARTICLE | PLAIN for n in names):
                    return True
            elif not FURNITURE.isdisjoint(re.split(r"[\s_-]+", value)):
                return True
    return False


def _blocks(html: str) -> list[tuple[int, str]]:
    """Lines of a page, each with the number of its marked part: an article, or what lies between articles of the main element; 0 outside."""
    lines: list[tuple[int, str]] = []
    words: list[str] = []
    inside, at = 0, 0
    articles, part = 0, 1
    skip, depth = "", 0  # the element being left out, and how many of it (or blocks in it) are open

    def end_line() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            lines.append((part if inside else 0, text))

    found = _TAG.search(html)
    while found:
        if not skip:
            words.append(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if skip in IMPLIED_END and name in BLOCKS and not depth and (closing or name == skip or skip == "p"):
            skip = ""  # it ends here without an end tag of its own, or with it
        if skip:
            if name == skip if skip not in IMPLIED_END else name in BLOCKS - IMPLIED_END:
                depth += -1 if closing else not attributes.endswith("/")
                skip = skip if depth or skip in IMPLIED_END else ""
        elif name in RAW and not closing:
            stop = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
        elif name:
            if name in BLOCKS:
                end_line()
            elif name == "br":
                words.append(" ")
            if not closing and name not in VOID and name not in ("html", "body", "article", "main") and (
                    name in ASIDE and not (name == "header" and inside) or _furniture(attributes, inside > 0)):
                skip, depth = name, int(name not in IMPLIED_END)
            elif name in ("article", "main"):
                if name == "article" and (closing or not _furniture(attributes)):
                    part += articles == closing.count("/")  # an outermost article begins or ends
                    articles = max(0, articles - 1) if closing else articles + 1
                if closing:
                    inside = max(0, inside - 1)
                elif _furniture(attributes):
                    skip, depth = name, 1
                else:
                    inside += 1
        found = _TAG.search(html, at)
    if not skip:
        words.append(html[at:])
    end_line()
    return lines


def page_lines(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the lines of that article or else of the page."""
    lines = _blocks(html)
    marked = any(part for part, _ in lines)
    return marked, [text for part, text in lines if part or not marked]


def page_parts(html: str) -> list[str]:
    """The marked articles of a page, each as one text, or else its lines."""
    lines = _blocks(html)
    marked = [(part, text) for part, text in lines if part]
    return [" ".join(text for _, text in own) for _, own in groupby(marked, lambda line: line[0])] or [text for _, text in lines]


def shared_lines(a: list[str], b: list[str]) -> tuple[set[int], set[int]]:
    """Places in both lists of a longest common subsequence; the k-th copy of a line meets the k-th."""
    where: dict[tuple[str, int], int] = {}
    seen: defaultdict[str, int] = defaultdict(int)
    for j, line in enumerate(b):
        where[line, seen[line]] = j
        seen[line] += 1
    seen.clear()
    tops: list[int] = []
    chain: list[tuple[int, int, int]] = []  # place in a, place in b, the match before
    last: list[int] = []
    for i, line in enumerate(a):
        j = where.get((line, seen[line]))
        seen[line] += 1
        if j is not None:
            k = bisect_left(tops, j)
            chain.append((i, j, last[k - 1] if k else -1))
            tops[k:k + 1], last[k:k + 1] = [j], [len(chain) - 1]
    left, right, at = set(), set(), last[-1] if last else -1
    while at >= 0:
        i, j, at = chain[at]
        left.add(i)
        right.add(j)
    return left, right


def _extracted(batches: Iterator[pa.RecordBatch], outline: bool = False) -> Iterator[pa.RecordBatch]:
    """Each page's parts, or their digests, under a digest of the whole row."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = list(zip(*(column.to_pylist() for column in part.columns)))
            keys = [blake2b(repr(row).encode("utf-8", "surrogatepass"), digest_size=16).digest() for row in rows]
            parts = [page_parts(html or "") for _, _, html in rows]
            if outline:
                parts = [[int.from_bytes(blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) for x in p] for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), part.column(0), part.column(1),
                                              pa.array(parts, pa.list_(pa.int64() if outline else pa.string()))], ["page", "id", "url", "parts"])


def _near(a: dict | None, b: dict | None) -> int:
    """Length of the path that two pages of one host share, else -1."""
    return len(commonprefix([a["path"], b["path"]])) if a and b and a["host"] == b["host"] else -1


def _own(row: dict, before: dict | None, after: dict | None) -> list[bool]:
    """For each part of a page, whether it is the page's own and not shared with the nearer neighbour."""
    other = before if _near(row, before) >= _near(row, after) else after
    common = shared_lines(row["parts"], other["parts"])[0] if _near(row, other) >= 0 else set()
    own = [i not in common for i in range(len(row["parts"]))]
    return own if any(own) else [True] * len(own)  # else a copy of the other page, not a template


def _differenced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages that share some of their parts with a neighbour, and which parts are their own.

    Rows come stretch by stretch in the order of host and path; each is laid beside the nearer of its two neighbours.
    """
    def told(rows: list[tuple]) -> pa.RecordBatch:
        found = [(row["page"], own) for row, *near in rows if not row["edge"] and not all(own := _own(row, *near))]
        return pa.RecordBatch.from_arrays([pa.array([page for page, _ in found], pa.binary()), pa.array([own for _, own in found], pa.list_(pa.bool_()))],
                                          ["page", "own"])

    before = row = None
    for batch in batches:
        rows = []
        for after in batch.to_pylist():
            ends = row is None or row["stretch"] != after["stretch"]
            if row:
                rows.append((row, before, None if ends else after))
            before, row = None if ends else row, after
        yield told(rows)
    if row:
        yield told([(row, before, None)])


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Sort pages by host, path and id in stretches, each with the last page before it and the first one after it (``edge``).

    So every page meets its neighbours in the whole order, however many partitions there are.
    """
    order = ["host", "path", "id"]
    ranged = stored(pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "page-order")
    ranged = ranged.withColumn("stretch", F.shiftright("row", 33)).withColumn("edge", F.lit(False))
    ends = ranged.groupBy("stretch").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    along = Window.orderBy("stretch")  # one row for each stretch
    beside = F.explode(F.array("before", "after")).alias("near")
    ends = ends.select("stretch", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after")).select(
        F.col("stretch").alias("beside"), beside)
    edges = ranged.join(ends, F.col("row") == F.col("near")).select(
        *[F.col(c) for c in pages.columns], "row", F.col("beside").alias("stretch"), F.lit(True).alias("edge"))
    return ranged.unionByName(edges).repartition("stretch").sortWithinPartitions("stretch", "row")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``id, url, text``, one row per page; the text is empty if nothing is left.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in page order. A null page is empty. Pages without a URL form a host of their
    own. Repeated rows give repeated results. Other columns are ignored.

    Pages are compared by digests of their parts. Their texts are taken from the pages again at the end,
    so they are neither stored nor sorted.
    """
    configure(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://", "")
    outlines = (rows.mapInArrow(partial(_extracted, outline=True), _OUTLINE).dropDuplicates(["page"])
                .withColumn("host", F.lower(F.substring_index(address, "/", 1))).withColumn("path", F.regexp_extract(address, "^[^/]*([^?#]*)", 1)))
    shared = stored(_with_neighbours(outlines.drop("url")).mapInArrow(_differenced, "page binary, own array<boolean>"), "shared-parts")
    own = F.filter("parts", lambda part, i: F.coalesce(F.get("own", i), F.lit(True)))
    return rows.mapInArrow(_extracted, _PARTS).join(shared, "page", "left").select("id", "url", F.array_join(own, " ").alias("text"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = main_text(read_table(spark, base_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
