"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Candidates get one more coordinate that brings all of them to the same norm; then the order by distance is the
order by inner product. They are dealt to cells around sampled pivots, and each part of a cell is a cover
tree. Covering radii bound the inner products below a node, level by level; the search goes to the
most promising leaf first, skips all that lie outside the wanted score window, and scores leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.session import configure, stored

TREE = 8192  # candidates of one tree, on average of a cell's parts
PIVOTS = 1024  # cells at most; larger ones have more parts
LEAF, FAN = 256, 8
QUERIES = 256  # searched together
LIMIT = 2.0 ** 26  # norm below which inner products are exact in a double
ANY = 1 << 62


def _bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product (node, query) of any point within the radius of a centre of that norm."""
    product = centres @ queries.T
    squares = (queries ** 2).sum(axis=1)
    distance = np.sqrt(np.maximum(squares + norm ** 2 - 2 * product, 0))
    radii, middle = radii[:, None], product + distance ** 2 / 2
    reach, slack = np.sqrt(squares) * radii, 1e-9 * (squares + norm ** 2) + 1e-3
    high = np.minimum(middle - np.maximum(distance - radii, 0) ** 2 / 2, product + reach)
    low = np.maximum(middle - (distance + radii) ** 2 / 2, product - reach)
    return low - slack, high + slack


def _augmented(vectors: np.ndarray, norm: float) -> np.ndarray:
    return np.hstack([vectors, np.sqrt(np.maximum(norm ** 2 - (vectors ** 2).sum(axis=1), 0))[:, None]])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


class CoverTree:
    """Cover tree over the rows of one part of a cell. A node's children lie within half its radius, or are ``FAN`` many."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm: float):
        self.ids, self.labels, self.vectors, self.norm = ids, labels, vectors, norm
        points = _augmented(vectors, norm)
        spread = _distances(points, points[0])
        level, self.levels, self.leaves = [(np.arange(len(ids)), 0, spread, -1)], [], []
        while level:
            self.levels.append((np.array([c for _, c, _, _ in level]), np.array([s.max() for _, _, s, _ in level]),
                                np.array([p for _, _, _, p in level])))
            below = []
            for at, (rows, centre, spread, _) in enumerate(level):
                if len(rows) <= LEAF or spread.max() == 0:
                    self.leaves.append((len(self.levels) - 1, at, rows))
                else:
                    below += [(*child, at) for child in self._children(points, rows, centre, spread)]
            level = below

    @staticmethod
    def _children(points, rows, centre, spread):
        """Take the farthest row as the next centre until all are within half the radius; deal rows to the nearest."""
        half, centres, nearest, distance = spread.max() / 2, [centre], np.zeros(len(rows), int), spread.copy()
        while len(centres) < FAN and distance.max() > half:
            centres.append(rows[distance.argmax()])
            new = _distances(points[rows], points[centres[-1]])
            closer = new < distance
            nearest[closer], distance[closer] = len(centres) - 1, new[closer]
        return [(rows[nearest == c], centre, distance[nearest == c]) for c, centre in enumerate(centres)]

    def search(self, queries: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, k: int) -> tuple:
        """(query, row, score) of rows that may be among the first ``k`` of a query with scores in ``low..high``.

        ``allowed(rows, queries)`` tells which rows a query may find. Ties with the k-th score are all returned.
        """
        bounds = []
        for centres, radii, parents in self.levels:
            least, most = _bounds(queries, self.vectors[centres], radii, self.norm)
            if bounds:
                least, most = np.maximum(least, bounds[-1][0][parents]), np.minimum(most, bounds[-1][1][parents])
            bounds.append((least, most))
        least = np.array([bounds[depth][0][at] for depth, at, _ in self.leaves])
        most = np.array([bounds[depth][1][at] for depth, at, _ in self.leaves])
        best, found = np.full((k, len(queries)), -np.inf), []
        most[least > high] = -np.inf
        while True:
            open_ = most >= np.maximum(low, best[0])
            if not open_.any():
                break
            leaf = np.where(open_, most, -np.inf).max(axis=1).argmax()
            asked, rows = np.flatnonzero(open_[leaf]), self.leaves[leaf][2]
            most[leaf] = -np.inf
            scores = self.vectors[rows] @ queries[asked].T
            fits = (scores >= np.maximum(low, best[0])[asked]) & (scores <= high[asked]) & allowed(rows, asked)
            row, query = np.nonzero(fits)
            if len(row):
                found.append((asked[query], rows[row], scores[row, query]))
                merged = np.vstack([best[:, asked], np.where(fits, scores, -np.inf)])
                best[:, asked] = np.partition(merged, len(merged) - k, axis=0)[-k:]
                best[:, asked] = np.sort(best[:, asked], axis=0)
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 3


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _values(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _first(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` hits of each query, by falling score and rising id."""
    order = np.lexsort((ids, -scores, queries))
    starts = np.flatnonzero(np.diff(queries[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < k]


def _searched(width: int, norm: float, k: int):
    """Rows come tree by tree, candidates before queries: build each tree, then let its queries stream by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, tree = None, [], None
        for batch in batches:
            keys = np.stack([_values(batch["tree"]), _values(batch["query"]).astype(np.int64)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[0, start] != current:
                    current, members, tree = keys[0, start], [], None
                if not keys[1, start]:
                    members.append((_values(part["id"]), _values(part["label"]), _matrix(part["vector"], width)))
                    continue
                tree = tree or CoverTree(*(np.concatenate(m) for m in zip(*members)), norm)
                for first in range(0, part.num_rows, QUERIES):
                    yield _hits(tree, part.slice(first, QUERIES), width, k)
    return run


def _hits(tree: CoverTree, asked: pa.RecordBatch, width: int, k: int) -> pa.RecordBatch:
    ids, labels, same = (_values(asked[c]) for c in ("id", "label", "same"))
    allowed = lambda rows, q: ((tree.labels[rows][:, None] == labels[q]) == same[q]) & (tree.ids[rows][:, None] != ids[q])
    query, row, score = tree.search(_matrix(asked["vector"], width), allowed, _values(asked["low"]), _values(asked["high"]), k)
    kept = _first(query, tree.ids[row], score, k)
    query, row = query[kept], row[kept]
    return pa.RecordBatch.from_arrays([asked["id"].take(pa.array(query)), asked["slot"].take(pa.array(query)),
                                       pa.array(tree.ids[row], asked["id"].type), pa.array(score[kept].astype(np.int64))],
                                      ["anchor", "slot", "found", "score"])


def _with(rows: DataFrame, more: str) -> T.StructType:
    return T.StructType([*rows.schema.fields, *T.StructType.fromDDL(more).fields])


class _Forest:
    """Candidates dealt to cells around pivots, each cell in parts of about ``TREE`` rows."""

    def __init__(self, rows: DataFrame, width: int):
        size, norm = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
        self.width, self.norm = width, (norm or 0.0)
        # A bounded sample: one pivot for each TREE rows, PIVOTS at most, chosen by a hash of the id.
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, -(-size // TREE))).select("vector").collect()
        self.pivots = np.array([r.vector for r in sample]).reshape(-1, width)
        pivots, norm = _augmented(self.pivots, self.norm), self.norm

        def deal(batches):
            for batch in batches:
                points = _augmented(_matrix(batch["vector"], width), norm)
                distances = np.stack([_distances(points, p) for p in pivots])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances.argmin(axis=0)), pa.array(distances.min(axis=0))],
                                                 [*batch.schema.names, "cell", "distance"])

        schema = _with(rows, "cell bigint, distance double")
        self.rows = stored(rows.mapInArrow(deal, schema), "cells")
        found = {r.cell: r for r in self.rows.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("size")).collect()}
        self.radii = np.array([found[c].radius if c in found else -1.0 for c in range(len(pivots))])
        self.parts = np.array([-(-found[c].size // TREE) if c in found else 0 for c in range(len(pivots))], int)
        first = F.array(*[F.lit(int(x)) for x in [*np.cumsum(self.parts) - self.parts, 0]])
        parts = F.array(*[F.lit(int(max(x, 1))) for x in [*self.parts, 1]])
        at = F.col("cell").cast("int")
        self.members = self.rows.select("id", "label", "vector", (F.get(first, at) + F.pmod(F.xxhash64("id"), F.get(parts, at))).alias("tree"))

    def _routed(self, queries: DataFrame, home: bool | None) -> DataFrame:
        """A row for each query and tree to search: those of its own cell (``home``), the others (False) or all.

        Cells whose bounds lie outside the query's window are left out.
        """
        pivots, radii, parts, norm, width = self.pivots, self.radii, self.parts, self.norm, self.width
        firsts = np.cumsum(parts) - parts

        def route(batches):
            for batch in (b.slice(i, QUERIES) for b in batches for i in range(0, b.num_rows, QUERIES)):
                least, most = _bounds(_matrix(batch["vector"], width), pivots, np.maximum(radii, 0), norm)
                wanted = (most >= _values(batch["low"])) & (least <= _values(batch["high"])) & (parts > 0)[:, None]
                if home is not None:
                    wanted &= (np.arange(len(pivots))[:, None] == _values(batch["cell"])) == home
                cell, query = np.nonzero(wanted)
                times = parts[cell]
                offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                taken = batch.take(pa.array(np.repeat(query, times)))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.repeat(firsts[cell], times) + offset)], [*taken.schema.names, "tree"])

        return queries.mapInArrow(route, _with(queries, "tree bigint"))

    def search(self, queries: DataFrame, k: int, home: bool | None = None) -> DataFrame:
        """First ``k`` rows for each ``id, slot`` of the queries: ``anchor, slot, found, score``, from every tree searched."""
        routed = self._routed(queries, home).drop("cell").withColumn("query", F.lit(True))
        both = self.members.withColumn("query", F.lit(False)).unionByName(routed, allowMissingColumns=True)
        key = queries.schema["id"].dataType.simpleString()
        return stored(both.repartition("tree").sortWithinPartitions("tree", "query").mapInArrow(
            _searched(self.width, self.norm, k), f"anchor {key}, slot bigint, found {key}, score bigint"), "hits")


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "found")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``; a score is the integer inner product with the anchor. An anchor's
    positives are its first other rows of the same label, by falling score, then rising id. For each of them,
    the negatives are the first rows of other labels that score from ``least_percent`` % of the positive's
    score up to that score; a negative score has none. ``anchors`` marks the rows to search for.

    Rows without id, label or vector, with a null or non-finite component, or too long for exact scores
    (norm of 2^26 after scaling) take no part. Shorter vectors count as filled up with zeros. Repeated
    ids are found each time, but never by an anchor of the same id. Other columns are ignored. Ids and labels are integers.
    """
    configure(rows.sparkSession)
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), anchors.alias("anchor")).where(length < LIMIT ** 2)
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    usable = stored(usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))), "vectors")
    forest = _Forest(usable, width)

    asking = forest.rows.where("anchor").select("id", "label", "vector", "cell")
    plain = asking.select("*", F.lit(True).alias("same"), F.lit(0).cast("long").alias("slot"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))
    near = forest.search(plain, positives, home=True)
    floor = _ranked(near, positives).where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("floor"))
    rest = plain.join(floor, "id", "left").withColumn("low", F.coalesce("floor", "low")).drop("floor")
    best = stored(_ranked(near.unionByName(forest.search(rest, positives, home=False)), positives).select(
        "anchor", F.col("rank").cast("long").alias("slot"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    windows = best.where("positive_score >= 0").select(
        F.col("anchor").alias("id"), "slot", F.expr(f"({least_percent} * positive_score + 99) div 100").alias("low"), F.col("positive_score").alias("high"))
    found = _ranked(forest.search(asking.withColumn("same", F.lit(False)).join(windows, "id"), negatives), negatives)
    return best.join(found, ["anchor", "slot"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                                                       "positive_score", F.col("score").alias("negative_score"))
