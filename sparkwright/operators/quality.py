"""Data-quality rules evaluated in one pass, reported in the quality-results shape.

A rule is a named predicate with a dimension and a threshold. All rules of a suite are computed
by a single aggregation over the table (no pass per rule) and reshaped into one row per check.
A NULL rule outcome is not a failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_COLUMNS = ["check_ts", "table_name", "check_name", "dimension", "failed_rows", "total_rows",
                  "failure_pct", "status", "threshold_pct"]


class QualityGateError(RuntimeError):
    """Raised when a hard rule of a suite fails."""


@dataclass(frozen=True)
class Rule:
    """``failed`` counts failing rows (an aggregate expression); ``threshold_pct`` tolerates a share."""
    name: str
    dimension: str
    failed: Column
    threshold_pct: float
    hard: bool = True


def completeness(column: str) -> Rule:
    return Rule(f"completeness_{column}", "COMPLETENESS", F.count_if(F.col(column).isNull()), 0.0)


def uniqueness(column: str) -> Rule:
    return Rule(f"uniqueness_{column}", "UNIQUENESS",
                F.count(F.lit(1)) - F.count_distinct(F.col(column)), 0.0)


def validity(name: str, bad_row: Column, threshold_pct: float) -> Rule:
    # coalesce(…, False): a NULL outcome is not a failure.
    return Rule(name, "VALIDITY", F.count_if(F.coalesce(bad_row, F.lit(False))), threshold_pct)


def age_micros(as_of: Column, newest: Column) -> Column:
    """Exact age in microseconds (may be negative)."""
    return F.unix_micros(as_of) - F.unix_micros(newest)


def whole_seconds(micros: Column) -> Column:
    """Elapsed whole seconds, truncated toward zero."""
    return (micros / F.lit(1_000_000)).cast("bigint")


def freshness_status(age_us: Column, warn_after: int = 3600, fail_after: int = 10800) -> Column:
    """PASS up to ``warn_after`` seconds of age, WARN up to ``fail_after``, else FAIL (exact)."""
    return (F.when(age_us <= warn_after * 1_000_000, "PASS").when(age_us <= fail_after * 1_000_000, "WARN")
            .otherwise("FAIL"))


def run_rules(df: DataFrame, rules: list[Rule], table_name: str, as_of: dt.datetime,
              fresh_ts: str | None = None, max_age_seconds: int = 3600) -> DataFrame:
    """Evaluate ``rules`` (and optionally freshness of ``fresh_ts``) in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [r.failed.alias(f"_f{i}") for i, r in enumerate(rules)]
    if fresh_ts:
        aggs.append(F.max(fresh_ts).alias("_newest"))
    one = df.agg(*aggs)
    check_ts = F.lit(as_of).cast("timestamp")
    rows = []
    for i, r in enumerate(rules):
        failed = F.col(f"_f{i}").cast("bigint")
        pct = F.try_divide(failed.cast("double") * 100.0, F.col("_total").cast("double"))
        status = F.when(pct <= F.lit(r.threshold_pct), "PASS").otherwise("FAIL")
        if r.threshold_pct == 0:
            status = F.when(failed == 0, "PASS").otherwise("FAIL")
        rows.append(F.struct(F.lit(r.name).alias("check_name"), F.lit(r.dimension).alias("dimension"),
                             failed.alias("failed_rows"), F.col("_total").cast("bigint").alias("total_rows"),
                             pct.alias("failure_pct"), status.alias("status"),
                             F.lit(r.threshold_pct).cast("double").alias("threshold_pct")))
    if fresh_ts:
        age = age_micros(check_ts, F.col("_newest"))
        failed = F.when(age > max_age_seconds * 1_000_000, 1).otherwise(0).cast("bigint")
        rows.append(F.struct(F.lit("timeliness_freshness").alias("check_name"), F.lit("TIMELINESS").alias("dimension"),
                             failed.alias("failed_rows"), F.lit(1).cast("bigint").alias("total_rows"),
                             (failed * 100.0).alias("failure_pct"), freshness_status(age).alias("status"),
                             F.lit(None).cast("double").alias("threshold_pct")))
    return (one.select(F.inline(F.array(*rows)))
            .select(check_ts.alias("check_ts"), F.lit(table_name).alias("table_name"), "check_name", "dimension",
                    "failed_rows", "total_rows", "failure_pct", "status", "threshold_pct"))


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking any row-level rule, with the names of the rules they break (for inspection)."""
    names = F.filter(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules.items()]),
                     lambda x: x.isNotNull())
    return df.withColumn("failed_checks", names).where(F.size("failed_checks") > 0)


def run_suite(spark: SparkSession, df: DataFrame, rules: list[Rule], table_name: str, as_of: dt.datetime,
              results_path: str, failures_path: str | None = None, row_rules: dict[str, Column] | None = None,
              fresh_ts: str | None = None) -> DataFrame:
    """Append check results to the results table, keep failing rows, and gate on hard rules."""
    results = run_rules(df, rules, table_name, as_of, fresh_ts).cache()
    results.write.mode("append").parquet(results_path)
    if failures_path and row_rules:
        failing_rows(df, row_rules).withColumn("check_ts", F.lit(as_of).cast("timestamp")) \
            .write.mode("append").parquet(failures_path)
    hard = {r.name for r in rules if r.hard}
    failed = [r.check_name for r in results.where(F.col("status") == "FAIL").select("check_name").collect()
              if r.check_name in hard]
    results.unpersist()
    if failed:
        raise QualityGateError(f"hard quality rules failed: {sorted(failed)}")
    return spark.read.parquet(results_path)


def volume_anomaly(counts: DataFrame, day_col: str, start: dt.date, end: dt.date, first_day: dt.date,
                   window_days: int = 7, max_deviation_pct: float = 30.0) -> DataFrame:
    """Flag days whose count deviates from the mean of the previous ``window_days`` days.

    ``counts`` holds (day, rows) for days with rows; a date spine fills missing days with 0.
    The spine has one row per calendar day, so its window is small whatever the table size.
    """
    spine = counts.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    c = spine.join(counts.withColumnRenamed(day_col, "day"), "day", "left").fillna(0, ["rows"])
    from pyspark.sql import Window
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    out = (c.withColumn("prior_avg", F.avg(F.col("rows").cast("double")).over(w))
           .withColumn("deviation_pct", F.when(F.col("prior_avg") != 0,
                                               F.abs(F.col("rows") - F.col("prior_avg")) / F.col("prior_avg") * 100.0))
           .where(F.col("day") >= F.lit(first_day)))
    return out.select("day", F.col("rows").cast("bigint").alias("rows_today"), "prior_avg", "deviation_pct",
                      F.when(F.col("deviation_pct") > max_deviation_pct, "FAIL").otherwise("PASS").alias("status"))
