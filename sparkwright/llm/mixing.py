"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096  # hash slices of a source; only the one where a draw stops is looked at by document


def weights_by_rank(docs: DataFrame, source_col: str, cycle: Sequence[float]) -> DataFrame:
    """Weights ``cycle[0], cycle[1], ...``, repeating, for the sources in code-point order, null last.

    Ranks the distinct sources (one small row each), not the documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", F.get(values, rank % len(cycle)).alias("weight"))


def source_targets(sources: DataFrame, share: float = 1.0, epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, weight, source_size``.

    The mix holds ``share`` of all sizes, dealt by weight. A source stops at ``epochs`` times its
    size; what it can't take is dealt again to the others, until none is above. The level (target
    per unit of weight) rises each time and is the only value that passes through the driver.
    """
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    cap, level, before = F.col("source_size") * float(epochs), 0.0, None
    while level != before:
        before = level
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(full, cap)).alias("held"), F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        level = (total - (row.held or 0.0)) / row.free if row.free else float("inf")
        level = max(level, before)
    return sources.withColumn("target", F.least(F.when(F.col("weight") > 0, F.col("weight") * F.lit(level)).otherwise(0.0), cap))


def _first_over(sums: DataFrame, by: str) -> DataFrame:
    """First value of ``by`` at which the sizes of a source pass ``wanted``, and what is missing before it."""
    upto = F.sum("size").over(Window.partitionBy("source").orderBy(by))
    return sums.withColumn("upto", upto).groupBy("source").agg(
        F.min(F.when(F.col("upto") > F.col("wanted"), F.col(by))).alias(f"{by}_over"),
        (F.first("wanted") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))), F.lit(0))).alias("wanted"))


def _draw_on(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Draw whole documents after ``stop`` that fit into ``left``, up to the next one too long for the rest."""
    same = F.col("source").eqNullSafe(F.col("named"))
    fitting = rows.join(state, same & (F.col("size") <= F.col("left")) & (F.col("place") > F.col("stop"))).select(
        "source", "size", "place.slice", "place.draw", F.col("left").alias("wanted"))
    slices = fitting.groupBy("source", "slice").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    coarse = stored(_first_over(slices, "slice").select(F.col("source").alias("coarse"), "slice_over", F.col("wanted").alias("rest")), "slice-stops")
    at_stop = fitting.join(coarse, F.col("source").eqNullSafe(F.col("coarse")) & (F.col("slice") == F.col("slice_over")))
    fine = _first_over(at_stop.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.first("rest").alias("wanted")), "draw")
    reached = coarse.join(fine, F.col("coarse").eqNullSafe(F.col("source")), "left")
    stop = F.struct(F.coalesce("slice_over", F.lit(SLICES)).alias("slice"), F.coalesce("draw_over", F.lit(0)).cast("long").alias("draw"))
    drawn = F.struct(F.col("stop").alias("after"), stop.alias("before"), F.col("left").alias("longest"))
    return state.join(reached, F.col("named").eqNullSafe(F.col("coarse")), "left").select(
        "named", F.coalesce("wanted", "rest", "left").alias("left"), stop.alias("stop"),
        F.when(F.col("stop.slice") < SLICES, F.concat("rounds", F.array(drawn))).otherwise(F.col("rounds")).alias("rounds"))


def _drawn(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """Draw whole documents in hash order, leaving out each that is too long for the rest: ``named, rounds``.

    ``rows`` has source, size and place, ``amounts`` has named and wanted (sizes to draw). A round ends at
    a document too long for what is left and the next goes on behind it, until no document fits. Of
    the places between ``after`` and ``before`` a round takes all documents not over ``longest``.
    """
    start = "named_struct('slice', -1, 'draw', 0L)"
    kind = "array<struct<after:struct<slice:int,draw:bigint>,before:struct<slice:int,draw:bigint>,longest:double>>"
    state = amounts.select("named", F.col("wanted").alias("left"), F.expr(start).alias("stop"), F.array().cast(kind).alias("rounds"))
    while True:
        state = stored(_draw_on(rows, state), "draws")
        if state.where(F.col("stop.slice") < SLICES).isEmpty():
            return state.select("named", "rounds")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", share: float = 1.0, epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Return ``id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` counts the words of the text (null: 0). ``weights`` holds ``source, weight``; sources
    missing there weigh nothing. Every document is taken the whole part of target / source_size
    times. The rest is filled with further whole documents in the order of a seeded hash of the id,
    so reruns agree; one too long for what is left is passed over, until none fits. The null
    source is a source like the others. Repeated rows count each; other columns are ignored.
    """
    configure(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.struct(F.pmod(draw, F.lit(SLICES)).cast("int").alias("slice"), draw.alias("draw")).alias("place")), "sizes")
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")).join(
        named, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(sources, share, epochs).withColumn("whole", F.floor(times))
            .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
            .select(F.col("source").alias("named"), "source_size", "target", "whole", "wanted"))
    plan = stored(plan, "targets")

    drawn = _drawn(sized, plan.select("named", "wanted")).withColumnRenamed("named", "drawn")
    source, place, size = F.col("source"), F.col("place"), F.col("size")
    extra = F.exists("rounds", lambda r: (place > r["after"]) & (place < r["before"]) & (size <= r["longest"]))
    return (sized.join(drawn, source.eqNullSafe(F.col("drawn"))).join(plan, source.eqNullSafe(F.col("named")))
            .select("id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.when((F.col("wanted") > 0) & extra, 1).otherwise(0)).alias("copies")))


def document_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by repeating weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    mixed = mix_sources(docs, weights_by_rank(docs, "source", (5, 2, 1)))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
