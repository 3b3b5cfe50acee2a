"""File layout within table partitions: rows clustered on several columns at once, in files planned by bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 10_000  # rows looked at to cut a column's values into ranges
BITS = 6  # ranges of a column: 2 to this power


def value_ranges(table: DataFrame, columns: list[str]) -> dict[str, list]:
    """Upper bounds of about equally full ranges of each column, from a bounded random sample of rows."""
    sample = table.select(*columns).orderBy(F.rand(7)).limit(SAMPLE).collect()
    found = {}
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        found[c] = sorted({values[len(values) * i // 2 ** BITS] for i in range(1, 2 ** BITS)}) if values else []
    return found


def z_order(ranges: dict[str, list]) -> Column:
    """Interleaved bits of the columns' range numbers: rows near each other in every column come near each other.

    Null lies in the first range. A filter on any of the columns then meets few files and row groups.
    """
    key = F.lit(0).cast("long")
    for place, (column, bounds) in enumerate(ranges.items()):
        number = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(column))) if bounds else F.lit(0)
        number = F.greatest(number, F.lit(0)).cast("long")  # the size is -1 for a null array
        for bit in range(BITS):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(ranges) + place))
    return key


def planned_files(table: DataFrame, partition_col: str, files: DataFrame, z: Column) -> DataFrame:
    """Add ``_z`` and ``_file``: cut each partition into ``files`` (partition, number) of equal row counts along ``z``.

    Rows of one z value that fill several files are dealt among them by a hash, so a hot value isn't one task's work.
    """
    placed = table.withColumn("_z", z)
    along = Window.partitionBy(partition_col).orderBy("_z")
    runs = placed.groupBy(partition_col, "_z").agg(F.count("*").alias("rows")).select(
        partition_col, "_z", "rows", F.sum("rows").over(along).alias("upto"), F.sum("rows").over(Window.partitionBy(partition_col)).alias("total"))
    share = lambda row: F.floor(row * F.col("files") / F.col("total"))
    cuts = runs.join(files, runs[partition_col].eqNullSafe(files["partition"])).select(
        F.col(partition_col).alias("_of"), F.col("_z").alias("_at"), share(F.col("upto") - F.col("rows")).alias("_first"), share(F.col("upto") - 1).alias("_last"))
    dealt = F.pmod(F.xxhash64(*table.columns), F.col("_last") - F.col("_first") + 1)
    return placed.join(cuts, F.col(partition_col).eqNullSafe(F.col("_of")) & (F.col("_z") == F.col("_at"))).select(
        *table.columns, "_z", (F.col("_first") + dealt).alias("_file"))
