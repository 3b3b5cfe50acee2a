"""Ids of all earlier micro-batches, stored so that a lookup reads little however long the history is.

Each batch publishes its ids as one run of files: split into hash buckets and sorted within them, with Parquet
Bloom filters on the id. Every ``MERGE`` runs are merged into one of the next level, so that the number of
runs grows with the logarithm of the number of batches; longer runs have more buckets. A lookup takes the widest
runs that cover the history and opens only the buckets its own ids fall into. A small batch also names its ids to
the scan, which skips row groups and pages by Bloom filter and sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.streaming.output import hadoop_path, publish

BUCKET = 250_000  # ids of a bucket, about
MERGE = 8
NAMED = 1000  # ids that a lookup names to the scan; larger batches read their buckets' id column


class SeenIds:
    """The id store under ``path``; one stream writes it."""

    def __init__(self, spark: SparkSession, path: str, id_col: str = "message_id", bucket: int = BUCKET):
        self.spark, self.path, self.id_col, self.bucket = spark, path.rstrip("/"), id_col, bucket

    def runs(self, before: int) -> list[tuple[int, int, int]]:
        """The fewest runs (first batch, last batch, buckets) that hold the ids of all batches below ``before``."""
        folder, fs = hadoop_path(self.spark, self.path)
        if not fs.exists(folder):
            return []
        widest = {}  # last batch of a run -> its widest run
        for entry in fs.listStatus(folder):
            first, last, buckets = map(int, entry.getPath().getName().removeprefix("run-").split("-"))
            widest[last] = min((first, last, buckets), widest.get(last, (first, last, buckets)))
        found, last = [], before - 1
        while last >= 0:
            found += [widest[last]] if last in widest else []
            last = widest.get(last, (last,))[0] - 1
        return found

    def _read(self, run: tuple[int, int, int]) -> DataFrame:
        return self.spark.read.schema(f"{self.id_col} string, bucket int").parquet("{}/run-{}-{}-{}".format(self.path, *run))

    def _publish(self, ids: DataFrame, first: int, last: int) -> None:
        buckets = 1 << max(0, -(-ids.count() // self.bucket) - 1).bit_length()
        # A bucket's ids are sorted in one task, so an id lies in one row group, whose filter is 1 MB at most.
        # A dictionary would hold all ids again, and be read before any page.
        rows = (ids.select(self.id_col, F.pmod(F.xxhash64(self.id_col), F.lit(buckets)).cast("int").alias("bucket"))
                .repartition(buckets, "bucket").sortWithinPartitions("bucket", self.id_col))
        writer = (rows.write.partitionBy("bucket").option(f"parquet.bloom.filter.enabled#{self.id_col}", "true")
                  .option("parquet.bloom.filter.adaptive.enabled", "true")
                  .option(f"parquet.enable.dictionary#{self.id_col}", "false"))
        publish(self.spark, writer, f"{self.path}/run-{first}-{last}-{buckets}")

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose id is in no batch before ``batch_id``. Rows without an id are always unseen."""
        runs = self.runs(batch_id)
        if not runs:
            return rows
        ids = rows.select(F.col(self.id_col).cast("string").alias(self.id_col)).where(F.col(self.id_col).isNotNull())
        named = [r[0] for r in ids.distinct().limit(NAMED + 1).collect()]
        # Numbers of buckets are powers of two: a bucket of the longest run tells those of the others.
        most = F.lit(max(buckets for _, _, buckets in runs))
        touched = [r[0] for r in ids.select(F.pmod(F.xxhash64(self.id_col), most)).distinct().collect()]
        for run in runs:
            history = self._read(run).where(F.col("bucket").isin(sorted({b % run[2] for b in touched})))
            if len(named) <= NAMED:
                history = history.where(F.col(self.id_col).isin(named))
            rows = rows.join(history.select(self.id_col), self.id_col, "left_anti").select(rows.columns)
        return rows

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the ids of a batch, once; then merge runs if it completes a group of ``MERGE``."""
        if not any(last == batch_id for _, last, _ in self.runs(batch_id + 1)):
            self._publish(rows.select(F.col(self.id_col).cast("string").alias(self.id_col)), batch_id, batch_id)
        width = MERGE
        while (batch_id + 1) % (width * MERGE) == 0:
            width *= MERGE
        if (batch_id + 1) % width == 0:
            start = batch_id + 1 - width
            first, *others = [self._read(run) for run in self.runs(batch_id + 1) if run[0] >= start]
            for run in others:
                first = first.unionAll(run)
            if others:
                self._publish(first.select(self.id_col), start, batch_id)
