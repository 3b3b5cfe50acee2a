"""Lines that repeat across documents, through levelled sorted runs of line hashes.

Documents come in batches of rising ids. The keys of a batch are anti-joined with the runs that
earlier batches left, and what is new is added as a run of its own, bucketed and sorted by hash, so
that later merge joins read it in place. ``FANOUT`` runs of one level are compacted into one of the
next. Each key is in exactly one run, with the smallest id that holds it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import configure, stored, work_dir
from sparkwright.sources.tables import read_table

FANOUT = 3
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Sorted runs of 128-bit line hashes, each with the id that first held the line."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, "h1", "h2").write.bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
         .option("path", work_dir(self.spark, "line-run")).saveAsTable(name))
        return name

    def owners(self) -> DataFrame:
        """All keys so far: ``h1, h2, owner``."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        out = runs[0]
        for run in runs[1:]:
            out = out.union(run)
        return out

    def add(self, keys: DataFrame) -> None:
        """Add the keys (``h1, h2, owner``) that no run holds yet, and compact full levels."""
        for level in self.levels:
            for name in level:
                keys = keys.join(self.spark.table(name), ["h1", "h2"], "left_anti")
        new, at = self._write(keys), 0
        while True:
            if at == len(self.levels):
                self.levels.append([])
            self.levels[at].append(new)
            if len(self.levels[at]) < FANOUT:
                return
            full, self.levels[at] = self.levels[at], []
            merged = self.spark.table(full[0])
            for name in full[1:]:
                merged = merged.union(self.spark.table(name))
            new, at = self._write(merged), at + 1
            self._forget(full)

    def _forget(self, names: list[str]) -> None:
        for name in names:  # only the catalog entry; the files stay in the work folder
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> DataFrame:
        """The keys as a plain table, after which the runs are no longer in the catalog."""
        out = stored(self.owners(), "line-owners")
        self._forget([name for level in self.levels for name in level])
        self.levels = []
        return out


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 10,
                   batches: int = 4) -> DataFrame:
    """Drop lines that a document with a smaller id already has: ``id, lines, dropped, kept_text``.

    Texts are split at line feeds; null and empty texts are one empty line. Two lines are equal when
    they are so without ASCII white space at both ends and with A-Z lower-cased; lines whose key has
    fewer than ``shortest`` characters always stay. The first document keeps all its lines, also
    repeated ones. A row without an id neither takes nor loses lines. Rows that share an id don't
    take lines from each other. Other columns are ignored.
    """
    spark = configure(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    lines = stored(texts.where("id is not null").select("id", F.xxhash64("text").alias("mark"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
                   .select("id", "mark", "at", key.alias("key"))
                   .select("id", "mark", "at", (F.char_length("key") >= shortest).alias("long"), F.xxhash64("key").alias("h1"),
                           F.xxhash64(F.lit(shortest), "key", F.lit("line")).alias("h2")), "lines")
    cuts = lines.agg(F.percentile_approx("id", [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = LineRuns(spark)
    for low, high in zip(edges, edges[1:]):
        batch = lines.where("long")
        batch = batch if low is None else batch.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        runs.add(batch.groupBy("h1", "h2").agg(F.min("id").alias("owner")))
    owners = runs.close()

    repeated = lines.where("long").join(owners, ["h1", "h2"]).where("id > owner").select("id", "mark", "at").distinct()
    touched = repeated.groupBy("id", "mark").agg(F.sort_array(F.collect_list("at")).alias("places"))
    # Runs of kept lines lie between dropped places, so the text is put together by slices.
    kept = texts.withColumn("mark", F.xxhash64("text")).join(touched, ["id", "mark"], "left").withColumn("all", F.split("text", "\n", -1))
    starts = F.concat(F.array(F.lit(-1)), F.col("places"))
    ends = F.concat(F.col("places"), F.array(F.size("all")))
    slices = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(F.col("all"), a + 2, b - a - 1)))
    return kept.select("id", F.size("all").cast("long").alias("lines"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("dropped"),
                       F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(slices, "\n")).alias("kept_text"))


def document_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per document, those dropped as repeats of an earlier document, and a digest of the rest."""
    found = repeated_lines(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"),
                        F.sha2("kept_text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH line AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place FROM documents),
keyed AS (
  SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM line),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
