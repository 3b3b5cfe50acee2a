"""Exact duplicates by sorting whole contents.

Sampled splitters range-partition the normalised texts by their beginnings, an external sort places
equal texts side by side, and neighbours are compared in full. Only a text with more than ``RUN`` copies is
dealt to several runs, by a hash of the id; the results of its runs are then merged by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.session import configure, stored
from sparkwright.sources.tables import read_table

SPLITTER = 64  # characters of a text that the sampled splitters hold; a hash orders equal beginnings
RUN = 1000  # copies of one text that are sorted together, on average


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalised: Column | None = None) -> DataFrame:
    """Return ``id, digest, keep_id, copies, kept``, one row per input row.

    Rows are equal when their normalised texts (``normalised``, by default the text itself, null as
    empty) are identical. The row with the smallest or largest id stays; ``digest`` is the hex
    SHA-256 of the normalised text. Rows that repeat an id and its text are kept together. A null id
    only stays where no row of the group has an id. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    configure(docs.sparkSession)
    text = F.coalesce((F.col(text_col) if normalised is None else normalised).cast("string"), F.lit(""))
    best = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("id"), text.alias("content")).withColumn("mark", F.xxhash64("content"))
    many = stored(rows.groupBy("mark").agg(F.ceil(F.count("*") / RUN).alias("runs")).where("runs > 1"), "frequent-texts")
    dealt = rows.join(many, "mark", "left").select(
        "id", "content", "mark", F.substring("content", 1, SPLITTER).alias("head"), F.col("runs").isNotNull().alias("split"),
        F.coalesce(F.pmod(F.xxhash64("id"), "runs"), F.lit(0)).alias("run")).repartitionByRange("head", "mark", "run")
    equal = Window.partitionBy("head", "mark", "run", "content")
    members = stored(dealt.select("id", F.sha2("content", 256).alias("digest"), "split", "run", best("id").over(equal).alias("keep_id"),
                                  F.count("*").over(equal).alias("copies")), "content-runs")
    runs = members.where("split").select("digest", "run", "keep_id", "copies").distinct()
    merged = runs.groupBy("digest").agg(best("keep_id").alias("best_id"), F.sum("copies").alias("all_copies"))
    found = members.join(stored(merged, "merged-runs"), "digest", "left").withColumn(
        "keep_id", F.when(F.col("split"), F.col("best_id")).otherwise(F.col("keep_id")))
    return found.select("id", "digest", "keep_id", F.coalesce("all_copies", "copies").alias("copies"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with identical texts; the newest (largest id) of each group stays."""
    found = exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.col("digest").alias("text_sha256"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
