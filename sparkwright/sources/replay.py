"""Replay a table as an ordered stream (backfills, reprocessing, and stream tests)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay(df: DataFrame, order_col: str, path: str, run: Callable[[], None], chunks: int = 4) -> None:
    """Deliver ``df`` to stream jobs in ``chunks`` consecutive ranges of the time column ``order_col``.

    Each range is appended to the source folder ``path`` by parallel tasks; then ``run`` lets the jobs
    consume all new files (trigger ``availableNow``) before the next range comes, so that one range is one
    micro-batch however many files it has. Rows without a time come with the last range.
    """
    micros = F.unix_micros(F.col(order_col))
    probs = [i / chunks for i in range(1, chunks)]
    cuts = sorted(set(df.select(micros.alias("_t")).approxQuantile("_t", probs, 0.001))) if probs else []
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        # Compared as timestamps, the bounds reach the scan as pushed filters.
        above = F.lit(True) if lo is None else F.col(order_col) > F.timestamp_micros(F.lit(int(lo)))
        part = df.where(above | F.col(order_col).isNull() if hi is None else above & (F.col(order_col) <= F.timestamp_micros(F.lit(int(hi)))))
        part.write.mode("append").parquet(path)
        run()
