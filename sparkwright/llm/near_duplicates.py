"""Near-duplicate documents by colliding MinHash coordinates, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words (A-Z lower-cased; a shorter document counts
as one run). Two documents are linked when the overlap of their sets is at least ``percent`` of
their union, and linked documents form a group, directly or through others.

1. Each set gets a signature of ``COORDINATES`` values. Equal sets collapse to one document first.
2. Documents are posted under their (coordinate, value) pairs. A linked pair shares at least
   ``least`` of them (but for a chance below ``MISS``), so it also shares one of each document's
   ``COORDINATES - least + 1`` rarest: only those are posted, and the long posting lists of common
   passages are skipped.
3. In short lists the shared coordinates of each pair are counted, and pairs above the threshold
   are compared on their sets. Documents in long lists are gathered into clusters instead, whose shared
   coordinates are counted block against block in tasks of bounded size. Only documents with a partner above
   the threshold are compared on their sets; a block returns a spanning forest of its links, not all of them.
4. Connected components over the links name each group by its smallest id.

Counting inside one cluster grows with the square of its blocks, set comparisons only where copies are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.words import chunks, find_words, rolling
from sparkwright.operators.graph import connected_components
from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

COORDINATES = 32
MISS = 1e-6
SHORT_LIST = 64  # documents in a posting list whose pairs are counted one by one
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000  # bounds of one side of a block comparison

_FACTORS = np.random.default_rng(20240401).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Shared coordinates that a pair at the similarity has, but for a chance of at most ``miss``."""
    p, below = percent / 100, 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * p ** k * (1 - p) ** (coordinates - k)
        if below > miss:
            return max(k, 1)
    return coordinates


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; without words the set is empty."""
    words = find_words(texts, lower=True)
    runs, sets = rolling(words.hash, width), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        sets.append(np.unique(runs[a:b - width + 1]) if b - a >= width else rolling(words.hash[a:b], b - a)[:1] if b > a
                    else runs[:0])
    return sets


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = shingle_sets(part.column(1), width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                signature = np.zeros((len(sets), COORDINATES), dtype=np.int32)
                if len(full):
                    joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                    for k, factor in enumerate(_FACTORS):
                        low = np.minimum.reduceat(joined * factor, starts) >> np.uint64(32)
                        signature[full, k] = low.astype(np.uint32).view(np.int32)
                digests = [hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES),
                                             pa.array(signature.ravel()))], ["id", "size", "digest", "signature"])
    return run


def _counted(least: int):
    """Pairs of each posting list that share at least ``least`` coordinates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            ids = members.field("id").to_numpy(zero_copy_only=False)
            signatures = members.field("signature").flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            left, right, a = [], [], 0
            for b in ends.tolist():
                own, s = ids[a:b], signatures[a:b]
                i, j = np.nonzero((s[:, None, :] == s[None, :, :]).sum(axis=2) >= least)
                use = own[i] < own[j]
                left.append(own[i[use]])
                right.append(own[j[use]])
                a = b
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), width)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, through incidence matrices."""
    values, where, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    use = counts[where] > 1
    row, column = row[use], column[where[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out, step = np.zeros((len(left), len(right)), dtype=np.float32), 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        matrix = np.zeros((len(left) + len(right), step), dtype=np.float32)
        matrix[row[a:b], column[a:b] - at] = 1
        out += matrix[:len(left)] @ matrix[len(left):].T
    return np.rint(out).astype(np.int64)


def _forest(percent: int):
    """Spanning forest of the links between the two blocks of a comparison (or within one)."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        block = table["block"].to_numpy()
        sets = [np.asarray(s.values, dtype=np.int64) for s in table["shingles"].combine_chunks()]
        sides = [np.flatnonzero(block == x) for x in np.unique(block)]
        a, b = (sides[0], sides[-1])
        pairs = []
        if len(sides) == len({table["low"][0].as_py(), table["high"][0].as_py()}):
            left, right = [sets[i] for i in a], [sets[i] for i in b]
            both = _overlaps(left, right)
            union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - both
            linked = 100 * both >= percent * union
            free_a, free_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
            for start in range(len(a)):
                front = np.array([start]) if free_a[start] else np.zeros(0, dtype=int)
                free_a[start] = False
                while len(front):  # from one side to the other until the component is complete
                    reached = np.flatnonzero(linked[front].any(axis=0) & free_b)
                    free_b[reached] = False
                    pairs += [(ids[a[start]], ids[b[j]]) for j in reached]
                    front = np.flatnonzero(linked[:, reached].any(axis=1) & free_a)
                    free_a[front] = False
                    pairs += [(ids[a[start]], ids[a[j]]) for j in front]
        found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def _likely(least: int):
    """Documents of two blocks (or within one) that share at least ``least`` coordinates with one of the other side."""
    def run(table: pa.Table) -> pa.Table:
        signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        block = table["block"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        shared = np.zeros((len(a), len(b)), dtype=np.uint8)
        for left, right in zip(signatures[a].T, signatures[b].T):
            shared += left[:, None] == right
        if low == high:
            np.fill_diagonal(shared, 0)
        found = shared >= least
        return table.take(np.union1d(a[found.any(axis=1)], b[found.any(axis=0)])).select(["id", "cluster", "block", "low", "high"])
    return run


def _likely_members(members: DataFrame, least: int) -> DataFrame:
    """Members (``id, cluster, size, signature``) with a likely partner, once for each comparison of two blocks that holds one."""
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.select("id", "signature", "cluster", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .repartition("cluster", "low", "high")  # else the join above leaves a whole cluster in one task
            .groupBy("cluster", "low", "high").applyInArrow(_likely(least), "id long, cluster long, block int, low int, high int"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    width: int = 5) -> DataFrame:
    """Group near-duplicate documents: ``id, size, component`` with one row per input row.

    ``size`` is the number of distinct shingles, ``component`` the smallest id of the group. A null,
    empty or blank text has size 0 and is alone; a null id has a null component. Rows that repeat an
    id and a text get equal results. Columns other than the two named are ignored.
    """
    configure(docs.sparkSession)
    least = least_matches(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(width), "id long, size long, digest binary, signature array<int>"), "sketches")
    known = sketches.where("digest is not null and id is not null")
    classes = known.groupBy("digest").agg(F.min("id").alias("first"))
    distinct = stored(known.join(classes.withColumnRenamed("first", "id"), ["digest", "id"], "left_semi")
                      .select("id", "size", "signature").dropDuplicates(["id", "signature"]), "distinct-sets")

    postings = distinct.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", (F.col("at").cast("long") * F.lit(1 << 32) + F.col("value")).alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rarest = (postings.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
              .withColumn("post", F.size("keys") - (least - 1)).where("post > 0")
              .select("id", F.explode(F.slice("keys", F.lit(1), F.col("post"))).alias("k")).select("id", "k.key"))
    rarest = stored(rarest, "postings")
    lengths = rarest.groupBy("key").agg(F.count("*").alias("length"), F.min("id").alias("low")).where("length > 1")

    lists = (rarest.join(lengths.where(F.col("length") <= SHORT_LIST), "key").join(distinct, "id")
             .groupBy("key").agg(F.collect_list(F.struct("id", "signature")).alias("members")).select("members"))
    pairs = stored(lists.mapInArrow(_counted(least), "a long, b long").distinct(), "pairs")
    crowded = rarest.join(lengths.where(F.col("length") > SHORT_LIST), "key").select("id", "low").distinct()
    clusters = connected_components(crowded, "id", "low").select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    likely = stored(_likely_members(distinct.join(clusters, "id"), least), "likely-members")

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(likely.select("id")).distinct()
    # A merge join at every size: the ids grow with the documents, so they are not for broadcasting.
    sets = stored(texts.join(wanted.hint("merge"), "id").select("id", "text").mapInArrow(_sets(width), "id long, shingles array<long>"), "sets")
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    near = (pairs.join(a, "a").join(b, "b").withColumn("both", both)
            .where(100 * F.col("both") >= percent * (F.size("set_a") + F.size("set_b") - F.col("both"))).select("a", "b"))
    crowd = likely.join(sets, "id").groupBy("cluster", "low", "high").applyInArrow(_forest(percent), "a long, b long")
    groups = connected_components(near.union(crowd), "a", "b")

    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return sketches.join(named, "digest", "left").select(
        "id", "size", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents at 85 % shared five-word shingles; the smallest id stays."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
