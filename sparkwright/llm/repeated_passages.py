"""Passages that repeat across documents, found by recompression.

A window of ``window`` consecutive words is repeated when the same words also stand in a document
with a smaller id. All words of repeated windows are dropped, judged on the input.

Comparing every window would shuffle one row per word. Recompression needs far fewer:

1. Rounds name runs of equal symbols and pairs of neighbours, starting from words. A name is a hash
   of what it replaces, so all executors give equal runs and pairs one global name without
   exchanging a dictionary. Whether two neighbours join depends only on words close by, so equal
   passages get equal symbols except at their edges.
2. Every window elects one symbol away from its edges (the one with the smallest name) and posts
   the phrase around it. Equal windows elect the same symbol, so they post the same phrase; about
   one word in fifteen is elected at all.
3. Phrases of two or more different texts reveal where repeats can be. Only the windows that
   elected such a phrase are compared, and each goes to the smallest id that holds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.words import Words, chunks, find_words, mix, rolling
from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

_NONE = np.uint64((1 << 64) - 1)
_LOW = np.uint64((1 << 32) - 1)


def round_limits(window: int) -> tuple[list[int], int, int]:
    """Longest symbols (in words) of each round, the words by which edges disturb the symbols, and
    the starts among which a window elects. Every window keeps room for two whole symbols."""
    limits, edge, longest = [], 0, 1
    while window - 2 * (edge + 4 * longest - 1) - 2 * longest + 1 >= 4 * longest:
        longest *= 2
        edge += 2 * longest - 1
        limits.append(longest)
    return limits, edge, window - 2 * edge - longest + 1


def _symbols(names: np.ndarray, doc: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after all rounds; no symbol spans two documents."""
    start, size = np.arange(len(names)), np.ones(len(names), dtype=np.int64)
    for turn, limit in enumerate(limits):
        if len(names) < 2:
            break
        first = np.concatenate([[True], (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])])
        heads = np.flatnonzero(first)
        count = np.diff(np.append(heads, len(names)))
        join = (count > 1) & (size[heads] * count <= limit)
        keep = first | ~join[np.cumsum(first) - 1]
        merged = heads[join]
        names[merged] = mix(names[merged] + count[join].astype(np.uint64), 2 * turn + 1)
        size[merged] *= count[join]
        names, start, size, doc = names[keep], start[keep], size[keep], doc[keep]

        left = (mix(names, turn + 101) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:] & (doc[1:] == doc[:-1]) & (size[:-1] + size[1:] <= limit))
        names[pair] = mix(names[pair] + mix(names[pair + 1], 7), 2 * turn + 2)
        size[pair] += size[pair + 1]
        keep = np.ones(len(names), dtype=bool)
        keep[pair + 1] = False
        names, start, size, doc = names[keep], start[keep], size[keep], doc[keep]
    return names, start


def elected_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every whole window, and the hash of the phrase that it elects."""
    n = len(words.hash)
    length = np.diff(words.first)
    doc = np.repeat(np.arange(len(length)), length)
    left = np.repeat(words.first[1:], length) - np.arange(n)
    at = np.flatnonzero(left >= window)
    if not len(at):
        return at, np.zeros(0, dtype=np.uint64)
    limits, edge, choice = round_limits(window)
    names, start = _symbols(words.hash.copy(), doc, limits)
    rank = np.full(n, _NONE)
    rank[start] = (mix(names, 5) & ~_LOW) | start.astype(np.uint64)
    width = 1
    while 2 * width <= choice:  # smallest rank among the next ``width`` words
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    rank = np.minimum(rank[:len(rank) - (choice - width)], rank[choice - width:])
    chosen = (rank[at + edge] & _LOW).astype(np.int64)
    phrase = rolling(words.hash, window - choice + 1)
    return at, phrase[chosen - edge]


def _kept(words: Words, d: int, dropped: np.ndarray | None = None) -> bytes:
    """The document's words joined by one space, without the dropped ones."""
    a, b = int(words.first[d]), int(words.first[d + 1])
    if a == b:
        return b""
    if dropped is None:
        return b" ".join(words.data[words.start[a]:words.end[b - 1]].tobytes().split())
    text, at = words.data[words.start[a]:words.end[b - 1]], int(words.start[a])
    hidden = np.zeros(len(text) + 1, dtype=np.int8)
    hidden[words.start[a:b][dropped] - at] += 1
    hidden[words.end[a:b][dropped] - at] -= 1
    return b" ".join(text[np.cumsum(hidden[:-1], dtype=np.int8) == 0].tobytes().split())


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column(1))
                at, phrase = elected_phrases(words, window)
                cuts = np.searchsorted(at, words.first)
                rows = range(part.num_rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(words.first)),
                    pa.array([hashlib.sha256(_kept(words, d)).hexdigest() for d in rows]),
                    pa.array([np.unique(phrase[cuts[d]:cuts[d + 1]]).view(np.int64) for d in rows], pa.list_(pa.int64())),
                ], ["id", "words", "digest", "phrases"])
    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column(part.schema.get_field_index("text")))
                at, phrase = elected_phrases(words, window)
                whole, cuts = rolling(words.hash, window), np.searchsorted(at, words.first)
                ids = part.column(0).to_pylist()
                for d, wanted in enumerate(part.column(part.schema.get_field_index("phrases"))):
                    own = slice(cuts[d], cuts[d + 1])
                    shared = np.isin(phrase[own], np.asarray(wanted.values, dtype=np.int64).view(np.uint64))
                    both = np.stack([whole[at[own][shared]], phrase[own][shared]]).view(np.int64)
                    both = np.unique(both, axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(both.shape[1], ids[d])), pa.array(both[0]),
                                                      pa.array(both[1])], ["id", "window", "phrase"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = find_words(part.column(part.schema.get_field_index("text")))
                whole = rolling(words.hash, window)
                removed, kept = [], []
                for d, taken in enumerate(part.column(part.schema.get_field_index("taken"))):
                    a, b = int(words.first[d]), int(words.first[d + 1])
                    hit = np.isin(whole[a:max(a, b - window + 1)], np.asarray(taken.values, dtype=np.int64).view(np.uint64))
                    change = np.zeros(b - a + 1, dtype=np.int64)
                    change[:len(hit)] += hit
                    change[window:window + len(hit)] -= hit
                    dropped = np.cumsum(change)[:-1] > 0
                    same = hashlib.sha256(_kept(words, d)).hexdigest() == part.column(1)[d].as_py()  # else another text of that id
                    removed.append(int(dropped.sum()) if same else None)
                    kept.append(_kept(words, d, dropped).decode())
                out = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(removed, pa.int64()), pa.array(kept)],
                                                 ["id", "digest", "removed", "kept_text"])
                yield out.filter(out.column(2).is_valid())
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Drop every word covered by a window that also stands in a document with a smaller id.

    Returns two tables. The first has one row per input row: ``id, words, digest`` (lower-case hex
    SHA-256 of all words joined by one space) and ``first``, the smallest id with the same words. The
    second has ``id, digest, removed, kept_text`` for texts that lose words although no smaller id
    has all of them; a later copy of a whole text of at least ``window`` words loses everything, and
    any other document loses nothing.

    Null and blank texts have no words. A row without an id neither takes nor loses words, and
    rows that share an id do not take words from each other. Other columns are ignored.
    """
    configure(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    posted = stored(texts.mapInArrow(_phrases(window), "id long, words long, digest string, phrases array<long>"), "phrases")
    first = posted.where("id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    distinct = posted.where(F.size("phrases") > 0).join(first.withColumnRenamed("first", "id"), ["digest", "id"], "left_semi")
    single = stored(distinct.select("id", "digest", F.explode("phrases").alias("phrase")).distinct(), "distinct-phrases")
    shared = single.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    suspects = single.join(shared, "phrase").groupBy("id", "digest").agg(F.collect_list("phrase").alias("phrases"))
    suspects = stored(texts.join(suspects, "id").select("id", "digest", "phrases", "text"), "suspects")

    windows = stored(suspects.select("id", "phrases", "text").mapInArrow(_windows(window), "id long, window long, phrase long"),
                     "windows")
    owners = windows.groupBy("window", "phrase").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    taken = (windows.join(owners, ["window", "phrase"]).where("id > owner")
             .groupBy("id").agg(F.collect_set("window").alias("taken")))
    changed = suspects.join(taken, "id").select("id", "digest", "text", "taken").mapInArrow(
        _cut(window), "id long, digest string, removed long, kept_text string")
    return posted.select("id", "words", "digest").join(first, "digest", "left"), changed.dropDuplicates(["id", "digest"])


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per document that repeat a 50-word passage of an earlier document, and a digest of the rest."""
    window = 50
    rows, changed = repeated_passages(read_table(spark, base_dir, "documents"), window=window)
    copy = (F.col("first") < F.col("id")) & (F.col("words") >= window)
    cut = changed.select("id", "digest", "removed", F.sha2("kept_text", 256).alias("cut_sha256"))
    return rows.join(cut, ["id", "digest"], "left").select(
        F.col("id").alias("doc_id"), F.col("words").alias("n_words"),
        F.when(copy, F.col("words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "digest")).alias("kept_sha256"))
