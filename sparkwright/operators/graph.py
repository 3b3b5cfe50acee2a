"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node of a link; the component is its smallest node.

    Each round ties every node's larger neighbours to its smallest one, then every node's smaller
    neighbours likewise. A chain of n links settles in about log(n) rounds. The smallest neighbour
    comes from an aggregation that combines before the shuffle, and the join that hands it back may
    be split by the runtime planner, so a node with very many links does not fill one task. Links
    with a null end and links of a node with itself are ignored.
    """
    edges = stored(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high").where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        edges = stored(small.union(lowest).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
