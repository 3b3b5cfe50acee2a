"""Warehouse job-log analysis: heaviest queries, large scans, hourly usage and table access audit.

The job log is a table of nested records (an error struct and an array of referenced tables);
the reports flatten it with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.sources.tables import read_table

TIB = float(2 ** 40)
GIB = float(2 ** 30)
ON_DEMAND_USD_PER_TIB = 6.25


def _table_ref(t) -> F.Column:
    return F.concat(t["project_id"], F.lit("."), t["dataset_id"], F.lit("."), t["table_id"])


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_jobs(jobs: DataFrame, k: int = 20) -> DataFrame:
    """Heaviest successful queries by bytes, with whole-second duration and on-demand cost."""
    ok = jobs.where((F.col("job_type") == "QUERY") & (F.col("state") == "DONE") & F.col("error_result").isNull()
                    & F.col("total_bytes_processed").isNotNull())
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    out = ok.select("job_id", "user_email", "total_bytes_processed",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
                    F.round(F.col("total_bytes_processed") / F.lit(TIB) * F.lit(ON_DEMAND_USD_PER_TIB), 4).alias("cost_usd"))
    top = _ranked_top(out, [F.col("total_bytes_processed").desc(), F.col("job_id")], k)
    return top.select("rank", "job_id", "user_email", "total_bytes_processed", "duration_seconds", "cost_usd")


def expensive_scans(jobs: DataFrame, min_gib: float = 100, k: int = 10) -> DataFrame:
    """Queries scanning more than ``min_gib`` GiB with the tables they referenced."""
    big = jobs.where((F.col("job_type") == "QUERY") & (F.col("total_bytes_processed") > F.lit(min_gib * GIB)))
    out = big.select("job_id", "user_email", "total_bytes_processed",
                     F.round(F.col("total_bytes_processed") / F.lit(GIB), 2).alias("gib"),
                     F.coalesce(F.array_join(F.transform("referenced_tables", _table_ref), ", "), F.lit("")).alias("tables"))
    top = _ranked_top(out, [F.col("total_bytes_processed").desc(), F.col("job_id")], k)
    return top.select("rank", "job_id", "user_email", "gib", "tables")


def hourly_usage(jobs: DataFrame) -> DataFrame:
    """Jobs, compute hours (slot-ms) and mean bytes per creation hour."""
    return (jobs.groupBy(F.date_trunc("hour", "creation_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.coalesce(F.sum("total_slot_ms") / F.lit(3_600_000.0), F.lit(0.0)).alias("compute_hours"),
                 F.avg("total_bytes_processed").alias("avg_bytes")))


def table_access_audit(jobs: DataFrame, k: int = 100) -> DataFrame:
    """Latest accesses: one per referenced table of every job, newest first."""
    acc = jobs.select("creation_time", "job_id", "user_email", "state",
                      F.posexplode("referenced_tables").alias("pos", "t"))
    order = [F.col("creation_time").desc(), F.col("job_id"), F.col("pos")]
    return (acc.orderBy(*order).limit(k)
            .select("creation_time", "job_id", "user_email", _table_ref(F.col("t")).alias("table_ref"), "state"))


def cost_by_user(jobs: DataFrame) -> DataFrame:
    """Monthly bill per user over successful queries; results from the cache cost nothing.

    Sums and table sets are combined before the shuffle, so one busy scheduler account is no hot task.
    """
    done = jobs.where((F.col("job_type") == "QUERY") & (F.col("state") == "DONE") & F.col("error_result").isNull()).select(
        F.to_date(F.date_trunc("month", "creation_time")).alias("month"), "user_email", "referenced_tables",
        F.when(~F.col("cache_hit"), F.coalesce("total_bytes_processed", F.lit(0))).otherwise(0).alias("billed"))
    bills = done.groupBy("month", "user_email").agg(F.count("*").alias("queries"), F.sum("billed").alias("bytes"))
    months = bills.groupBy("month").agg(F.sum("bytes").alias("month_bytes"))
    used = (done.select("month", "user_email", F.explode("referenced_tables").alias("t")).distinct()
            .groupBy("month", "user_email").agg(F.count("*").alias("tables_used")))
    return (bills.join(months, "month").join(used, ["month", "user_email"], "left")
            .select("month", "user_email", "queries", "bytes", F.round(F.col("bytes") / 2**40 * 6.25, 4).alias("cost_usd"),
                    F.when(F.col("month_bytes") != 0, F.col("bytes") / F.col("month_bytes")).alias("cost_share"),
                    F.coalesce("tables_used", F.lit(0)).alias("tables_used")))


def log_cost_by_user(spark: SparkSession, src: str) -> DataFrame:
    """Monthly warehouse bill per user, with share of the month and number of tables used."""
    return cost_by_user(read_table(spark, src, "warehouse_jobs"))


def raw_layer_readers(jobs: DataFrame) -> DataFrame:
    """Per user, the queries whose text reads raw brand tables instead of the canonical ones or the marts."""
    return (jobs.where(F.col("query").like("%.raw\\_brand\\__.%"))
            .groupBy("user_email").agg(F.count("*").alias("queries"), F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).alias("bytes"),
                                       F.max("creation_time").alias("last_query")))


def log_raw_layer_readers(spark: SparkSession, src: str) -> DataFrame:
    """Who still queries raw brand tables: queries, bytes and time of the last one."""
    return raw_layer_readers(read_table(spark, src, "warehouse_jobs"))


def log_top_jobs(spark: SparkSession, src: str) -> DataFrame:
    """Top 20 successful queries by bytes processed, with duration and on-demand cost."""
    return top_jobs(read_table(spark, src, "warehouse_jobs"))


def log_expensive_scans(spark: SparkSession, src: str) -> DataFrame:
    """Top 10 queries above 100 GiB with the tables they referenced."""
    return expensive_scans(read_table(spark, src, "warehouse_jobs"))


def log_hourly_usage(spark: SparkSession, src: str) -> DataFrame:
    """Jobs, compute hours and mean bytes per creation hour of the job log."""
    return hourly_usage(read_table(spark, src, "warehouse_jobs"))


def log_table_access_audit(spark: SparkSession, src: str) -> DataFrame:
    """The 100 latest table accesses unnested from the job log."""
    return table_access_audit(read_table(spark, src, "warehouse_jobs"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------------------

COST_BY_USER_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', timezone('UTC', creation_time)) AS DATE) AS month, user_email, referenced_tables,
         CASE WHEN NOT cache_hit THEN coalesce(total_bytes_processed, 0) ELSE 0 END AS billed
  FROM warehouse_jobs WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL),
u AS (SELECT month, user_email, count(DISTINCT t) AS n FROM (SELECT month, user_email, unnest(referenced_tables) AS t FROM j) GROUP BY ALL)
SELECT month, user_email, count(*) AS queries, CAST(sum(billed) AS BIGINT) AS bytes, round(sum(billed) / 1099511627776.0 * 6.25, 4) AS cost_usd,
       CAST(sum(billed) AS DOUBLE) / nullif(sum(sum(billed)) OVER (PARTITION BY month), 0) AS cost_share, coalesce(any_value(u.n), 0) AS tables_used
FROM j LEFT JOIN u USING (month, user_email) GROUP BY month, user_email
"""

RAW_LAYER_READERS_SQL = r"""
SELECT user_email, count(*) AS queries, CAST(coalesce(sum(total_bytes_processed), 0) AS BIGINT) AS bytes, max(creation_time) AS last_query
FROM warehouse_jobs WHERE regexp_matches(query, '\.raw_brand_.\.') GROUP BY user_email
"""

TOP_JOBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes_processed DESC, job_id) AS INTEGER) AS rank,
       job_id, user_email, total_bytes_processed,
       CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS duration_seconds,
       round(total_bytes_processed / 1099511627776.0 * 6.25, 4) AS cost_usd
FROM warehouse_jobs
WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL AND total_bytes_processed IS NOT NULL
ORDER BY total_bytes_processed DESC, job_id LIMIT 20
"""

EXPENSIVE_SCANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes_processed DESC, job_id) AS INTEGER) AS rank,
       job_id, user_email, round(total_bytes_processed / 1073741824.0, 2) AS gib,
       array_to_string(list_transform(referenced_tables, lambda t: t.project_id || '.' || t.dataset_id || '.' || t.table_id), ', ') AS tables
FROM warehouse_jobs
WHERE job_type = 'QUERY' AND total_bytes_processed > 100 * 1073741824.0
ORDER BY total_bytes_processed DESC, job_id LIMIT 10
"""

HOURLY_USAGE_SQL = """
SELECT date_trunc('hour', timezone('UTC', creation_time)) AS hour, count(*) AS jobs,
       coalesce(sum(total_slot_ms) / 3600000.0, 0.0) AS compute_hours,
       avg(total_bytes_processed) AS avg_bytes
FROM warehouse_jobs GROUP BY 1
"""

TABLE_ACCESS_AUDIT_SQL = """
SELECT creation_time, job_id, user_email,
       t.project_id || '.' || t.dataset_id || '.' || t.table_id AS table_ref, state
FROM (SELECT creation_time, job_id, user_email, state, unnest(referenced_tables) AS t,
             generate_subscripts(referenced_tables, 1) AS pos FROM warehouse_jobs)
ORDER BY creation_time DESC, job_id, pos LIMIT 100
"""
