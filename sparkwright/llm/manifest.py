"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of the tree above them. A parent is
the SHA-256 of up to ``FAN`` children's hex digests. It keeps a copy of its hash state before each child's
slot, so a changed child is folded in by resuming that state with the new digest and the right siblings only.

Spark folds a tree by blocks of ``BLOCK`` neighbours, block roots again by blocks, and so on; the paths then
come down the same way. No task holds more than one block, however many rows a group has.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import configure, stored

FAN = 8
DEPTH = 3  # levels that one task folds
BLOCK = FAN ** DEPTH

NODE = "tree bigint, place bigint, hash string, count bigint"
PATH = NODE + ", subroot string, root string, lefts array<binary>, rights array<binary>"
PROVED = "id {id}, leaf string, subroot string, root string, proof string, folded_root string"


def field_hash(*columns: str) -> Column:
    """Hex SHA-256 of a row's columns, each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _levels(nodes: list[bytes], count: int) -> list[list[bytes]]:
    """The block's nodes and the levels above them; a tree of ``count`` nodes that fits the block ends at its root."""
    levels = [nodes]
    while len(levels) <= DEPTH if count > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256(b"".join(below[i:i + FAN])).hexdigest().encode() for i in range(0, len(below), FAN)])
    return levels


def _slot(left: bytes, right: bytes, state=None) -> tuple:
    """A child's place in its parent: siblings on both sides and the parent's hash state before the child."""
    return left, right, state or hashlib.sha256(left)


def _slots(run: list[bytes]) -> list[tuple]:
    """The slots of all children of one parent, whose state is copied before each of them."""
    found, state = [], hashlib.sha256()
    for i, child in enumerate(run):
        found.append(_slot(b"".join(run[:i]), b"".join(run[i + 1:]), state.copy()))
        state.update(child)
    return found


def _block_paths(nodes: list[bytes], count: int, above: list[tuple]) -> list[list[tuple]]:
    """The slots on each node's way to the root, from the bottom; ``above`` is the way of the block's root."""
    paths = [above]
    for level in reversed(_levels(nodes, count)[:-1]):
        paths = [[slot, *paths[i // FAN]] for i in range(0, len(level), FAN) for slot in _slots(level[i:i + FAN])]
    return paths


def fold(node: bytes, path: list[tuple]) -> bytes:
    """The root that follows from a node's digest: resume each parent's state, add the node and its right siblings."""
    for _, right, state in path:
        resumed = state.copy()
        resumed.update(node + right)
        node = resumed.hexdigest().encode()
    return node


def _nodes(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    table = table.sort_by("place")
    return table, [h.encode() for h in table["hash"].to_pylist()], table["count"][0].as_py()


def _fold_block(table: pa.Table) -> pa.Table:
    table, nodes, count = _nodes(table)
    return pa.table({"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // BLOCK]),
                     "hash": [_levels(nodes, count)[-1][0].decode()], "count": pa.array([-(-count // BLOCK)])})


def _above(path: pa.Table) -> list[tuple]:
    return [_slot(left, right) for left, right in zip(path["lefts"][0].as_py(), path["rights"][0].as_py())]


def _same(path: pa.Table, name: str, rows: int) -> pa.Array:
    return pa.array([path[name][0].as_py()] * rows, pa.string())


def _hand_down(table: pa.Table, path: pa.Table) -> pa.Table:
    table, nodes, count = _nodes(table)
    paths = _block_paths(nodes, count, _above(path))
    sides = [pa.array([[slot[side] for slot in p] for p in paths], pa.list_(pa.binary())) for side in (0, 1)]
    return pa.table([*(table[c] for c in ("tree", "place", "hash", "count")), _same(path, "subroot", len(paths)),
                     _same(path, "root", len(paths)), *sides], ["tree", "place", "hash", "count", "subroot", "root", "lefts", "rights"])


def _prove(table: pa.Table, path: pa.Table) -> pa.Table:
    table, nodes, count = _nodes(table)
    paths = _block_paths(nodes, count, _above(path))
    received = [h.encode() for h in table["received"].to_pylist()]
    return pa.table({"id": table["id"], "leaf": table["hash"], "subroot": _same(path, "subroot", len(paths)),
                     "root": _same(path, "root", len(paths)),
                     "proof": [b"".join([left + right for left, right, _ in p]).decode() for p in paths],
                     "folded_root": [fold(node, p).decode() for node, p in zip(received, paths)]})


def _block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _tiers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, those roots' blocks' roots ... up to one root for each tree."""
    tiers = [nodes]
    while len(tiers) == 1 or most > 1:
        tiers.append(stored(_block(tiers[-1]).applyInArrow(_fold_block, NODE), "manifest-tier"))
        most = -(-most // BLOCK)
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the lowest of the tiers, from those of the nodes above them."""
    for nodes in reversed(tiers):
        paths = stored(_block(nodes).cogroup(paths.groupBy("tree", "place")).applyInArrow(_hand_down, PATH), "manifest-paths")
    return paths


def _placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Number the groups in order and the leaves within each; return them with the largest group's size and the groups' number.

    The leaves are range-partitioned in order. A leaf's place is its row in the partition, behind
    the rows of its group in earlier partitions: only one row per partition and group is looked at together.
    """
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("hash"), F.col("received")]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("row", 33))
    group = Window.partitionBy("group")
    runs = stored(ranged.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        F.col("group").alias("named"), F.col("part").alias("at"),
        (F.col("first") - F.coalesce(F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("first"),
        F.sum("rows").over(group).alias("count"),
        (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree")), "manifest-runs")
    most, trees = runs.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    placed = ranged.join(runs, F.col("group").eqNullSafe(F.col("named")) & (F.col("part") == F.col("at"))).select(
        "tree", (F.col("row") - F.col("first")).alias("place"), "hash", "count", "id", "received")
    return placed, most, trees


def merkle_manifest(rows: DataFrame, leaf: Column, received: Column | None = None, id_col: str = "doc_id",
                    group_col: str = "lang") -> DataFrame:
    """Return ``id, leaf, subroot, root, proof, folded_root, verified``, one row per input row.

    ``leaf`` is the hex digest of a row as published (see :func:`field_hash`), ``received`` that of the copy to
    verify (default: the same). Leaves of a group follow each other by id (null first, equal ids by
    digest); ``subroot`` is the group's root, and the subroots in the order of their groups (null first,
    by UTF-8 bytes) give ``root``. ``proof`` holds the hex digests of all siblings on the way to the root, left to
    right and level by level. ``folded_root`` follows from the received digest and the proof, and
    ``verified`` says whether it is the root. Repeated rows are leaves each; other columns are ignored.
    """
    configure(rows.sparkSession)
    leaves = stored(rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), leaf.alias("hash"),
                                (leaf if received is None else received).alias("received")), "manifest-leaves")
    placed, most, trees = _placed(leaves)
    tiers = _tiers(placed, most)
    groups = _tiers(tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "hash",
                                     F.lit(trees).cast("long").alias("count")), trees)
    none = F.array().cast("array<binary>")
    top = groups[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"),
                            none.alias("lefts"), none.alias("rights"))
    subroots = _descend(groups[:-1], top).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "hash", "count",
                                                 F.col("hash").alias("subroot"), "root", "lefts", "rights")
    paths = _descend(tiers[1:-1], subroots)
    proved = _block(placed).cogroup(paths.groupBy("tree", "place")).applyInArrow(
        _prove, PROVED.format(id=leaves.schema["id"].dataType.simpleString()))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
