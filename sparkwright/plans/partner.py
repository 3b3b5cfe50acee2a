"""Marketplace partner orders landed as raw JSON: validation, routing, drift, extras and replay.

Payloads are parsed once into ``map<string, variant>``: a missing key, a JSON null and a quoted
number stay distinct (the variant keeps the JSON type), and unknown keys survive with their
values unchanged. Everything runs as column expressions, so the checks are one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import stored, work_dir
from sparkwright.sources.files import stored_file_contents
from sparkwright.sources.tables import read_table

KNOWN_KEYS = ["order_id", "amount", "customer_id", "channel", "event_ts"]
CHANNELS = ["PHYSICAL", "DIGITAL"]
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# Strict JSON: Spark's reader otherwise accepts single quotes and NaN/Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false", "allowBackslashEscapingAnyCharacter": "false"}


def parse_object(payload: Column) -> Column:
    """The payload as ``map<string, variant>``; NULL unless it is a strict JSON object."""
    return F.from_json(payload, "map<string,variant>", STRICT_JSON)


def json_type(m: Column, key: str) -> Column:
    """JSON type of a key's value: STRING, VOID (null), BIGINT, DECIMAL(p,s), DOUBLE, OBJECT, ...;
    NULL when the key is absent."""
    return F.when(F.map_contains_key(m, key), F.schema_of_variant(m[key]))


def is_string(m: Column, key: str) -> Column:
    """True when the key holds a JSON string."""
    return F.coalesce(json_type(m, key) == "STRING", F.lit(False))


def is_number(m: Column, key: str) -> Column:
    """True when the key holds a JSON number."""
    return F.coalesce(json_type(m, key).rlike(_NUMBER), F.lit(False))


def text_of(m: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else NULL."""
    return F.when(is_string(m, key), F.variant_get(m[key], "$", "string"))


def number_of(m: Column, key: str) -> Column:
    """The key's value as a double when it is a JSON number, else NULL."""
    return F.when(is_number(m, key), F.try_variant_get(m[key], "$", "double"))


def _missing(m: Column, key: str) -> Column:
    return ~F.map_contains_key(m, key) | (json_type(m, key) == "VOID")


def first_error(m: Column) -> Column:
    """The first failing check of the partner order schema, or NULL for a valid record.

    Required keys order_id, amount, customer_id (present, not null); order_id and customer_id are
    JSON strings; amount a JSON number ≥ 0; channel, when present, exactly PHYSICAL or DIGITAL.
    Extra keys pass.
    """
    amount = number_of(m, "amount")
    channel_bad = F.map_contains_key(m, "channel") & ~F.coalesce(text_of(m, "channel").isin(*CHANNELS), F.lit(False))
    return (F.when(m.isNull(), "invalid JSON")
            .when(_missing(m, "order_id"), "missing order_id")
            .when(_missing(m, "amount"), "missing amount")
            .when(_missing(m, "customer_id"), "missing customer_id")
            .when(~is_string(m, "order_id"), "order_id type")
            .when(~is_number(m, "amount"), "amount type")
            .when(amount < 0, "amount minimum")
            .when(~is_string(m, "customer_id"), "customer_id type")
            .when(channel_bad, "channel enum"))


def validate(raw: DataFrame) -> DataFrame:
    """One row per delivery (copies are identical) with the parsed map, ``valid`` and ``error``."""
    d = raw.dropDuplicates(["delivery_id"]).withColumn("_m", parse_object(F.col("payload")))
    return d.withColumn("error", first_error(F.col("_m"))).withColumn("valid", F.col("error").isNull())


def route(spark: SparkSession, raw: DataFrame, valid_path: str, dead_letter_path: str) -> None:
    """Append valid records to the raw orders table and failures, with raw text, to the dead letters."""
    checked = validate(raw).drop("_m").cache()
    checked.where("valid").drop("valid", "error").write.mode("append").parquet(valid_path)
    (checked.where("NOT valid").select("delivery_id", "received_ts", "partner", "payload", "error")
     .write.mode("append").parquet(dead_letter_path))
    checked.unpersist()


def raw_extras(raw: DataFrame) -> DataFrame:
    """Known keys as typed columns; all unknown top-level keys kept in one JSON text column."""
    d = raw.dropDuplicates(["delivery_id"]).withColumn("_m", parse_object(F.col("payload"))).where(F.col("_m").isNotNull())
    m = F.col("_m")
    extras = F.map_filter(m, lambda k, v: ~k.isin(*KNOWN_KEYS))
    return d.select("delivery_id", text_of(m, "order_id").alias("order_id"), number_of(m, "amount").alias("amount"),
                    text_of(m, "customer_id").alias("customer_id"), text_of(m, "channel").alias("channel"),
                    text_of(m, "event_ts").alias("event_ts"),
                    F.when(F.size(extras) > 0, F.to_json(extras)).alias("raw_extras"))


def schema_drift(raw: DataFrame) -> DataFrame:
    """New keys (INFO) and missing known keys (CRITICAL) per day and partner, with record counts."""
    d = raw.dropDuplicates(["delivery_id"]).withColumn("_m", parse_object(F.col("payload"))).where(F.col("_m").isNotNull())
    keys = F.array_distinct(F.map_keys("_m"))
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])
    tagged = F.concat(
        F.transform(F.array_except(keys, known), lambda k: F.struct(k.alias("key"), F.lit("new").alias("kind"))),
        F.transform(F.array_except(known, keys), lambda k: F.struct(k.alias("key"), F.lit("missing").alias("kind"))))
    e = d.select(F.to_date("received_ts").alias("day"), "partner", F.explode(tagged).alias("t"))
    return (e.groupBy("day", "partner", F.col("t.key").alias("key"), F.col("t.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("day", "partner", "key", "kind",
                    F.when(F.col("kind") == "new", "INFO").otherwise("CRITICAL").alias("severity"), "records"))


def contract_view(extras: DataFrame) -> DataFrame:
    """Stable dashboard columns over the evolving feed: defaults and a promoted extra key."""
    xm = parse_object(F.col("raw_extras"))
    return (extras.where(F.col("amount") > 0)
            .select("delivery_id", "order_id", "customer_id", "amount",
                    F.coalesce("channel", F.lit("UNKNOWN")).alias("channel"),
                    F.to_date(F.try_to_timestamp("event_ts")).alias("order_date"),
                    text_of(xm, "discount_code").alias("discount_code")))


_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def repair(m: Column) -> Column:
    """Known fixes for rejected records: the renamed customer key, quoted amounts, numeric ids."""
    renamed = F.when(~F.map_contains_key(m, "customer_id") & F.map_contains_key(m, "customerId"),
                     F.map_concat(F.map_filter(m, lambda k, v: k != "customerId"),
                                  F.create_map(F.lit("customer_id"), m["customerId"]))).otherwise(m)
    amt_text = F.variant_get(renamed["amount"], "$", "string")
    fixed_amount = F.when(is_string(renamed, "amount") & amt_text.rlike(_DECIMAL_TEXT),
                          amt_text.try_cast("decimal(38,9)").cast("variant"))
    cid_text = F.variant_get(renamed["customer_id"], "$", "string")
    fixed_cid = F.when(is_number(renamed, "customer_id"), cid_text.cast("variant"))
    out = F.transform_values(renamed, lambda k, v: F.when((k == "amount") & fixed_amount.isNotNull(), fixed_amount)
                             .when((k == "customer_id") & fixed_cid.isNotNull(), fixed_cid).otherwise(v))
    return out


def replay_dead_letters(raw: DataFrame) -> DataFrame:
    """Re-validate rejected JSON-object records after the known fixes; report which recover."""
    rejected = validate(raw).where(~F.col("valid") & F.col("_m").isNotNull())
    fixed = rejected.withColumn("_fixed", repair(F.col("_m")))
    return fixed.select("delivery_id", first_error(F.col("_fixed")).isNull().alias("recovered"),
                        first_error(F.col("_fixed")).alias("error"))


def replay(spark: SparkSession, dead_letters: DataFrame, raw_orders_path: str, dead_letter_path: str) -> None:
    """Append recovered records (repaired payload) to the raw orders; keep the rest as dead letters.

    Records that are not JSON stay dead letters. The outcome is stored in the work folder before
    either table is written, so the dead letters may be those at ``dead_letter_path``.
    """
    fixed = dead_letters.withColumn("_fixed", repair(parse_object(F.col("payload"))))
    fixed = stored(fixed.withColumn("error", first_error(F.col("_fixed"))).withColumn(
        "payload", F.when(F.col("error").isNull(), F.to_json("_fixed")).otherwise(F.col("payload")))
        .select("delivery_id", "received_ts", "partner", "payload", "error"), "dead-letters")
    fixed.where("error is null").drop("error").write.mode("append").parquet(raw_orders_path)
    fixed.where("error is not null").write.mode("overwrite").parquet(dead_letter_path)


# --- entry points -----------------------------------------------------------------------------

def _raw(spark, src):
    from sparkwright.operators.relational import spread
    return spread(read_table(spark, src, "partner_orders_raw"))


def partner_validate_route(spark: SparkSession, src: str) -> DataFrame:
    """Valid flag and first error per partner delivery."""
    return validate(_raw(spark, src)).select("delivery_id", "valid", "error")


def partner_raw_extras(spark: SparkSession, src: str) -> DataFrame:
    """Known payload keys as columns and unknown keys as one JSON text per delivery."""
    return raw_extras(_raw(spark, src))


def partner_schema_drift(spark: SparkSession, src: str) -> DataFrame:
    """New and missing payload keys per day and partner, with record counts."""
    return schema_drift(_raw(spark, src))


def partner_contract_view(spark: SparkSession, src: str) -> DataFrame:
    """The stable dashboard view over partner orders with a positive amount."""
    return contract_view(raw_extras(_raw(spark, src)))


def partner_dead_letter_replay(spark: SparkSession, src: str) -> DataFrame:
    """Whether each rejected JSON-object delivery recovers after the known fixes."""
    return replay_dead_letters(_raw(spark, src))


def write_delivery_files(deliveries: DataFrame, path: str) -> None:
    """One text file per partner and UTC day of receipt: the payloads unchanged, a line each, ordered by delivery id."""
    rows = deliveries.select("partner", F.to_date("received_ts").alias("received_date"), "delivery_id", "payload")
    (rows.repartition("partner", "received_date").sortWithinPartitions("partner", "received_date", "delivery_id", "payload")
     .drop("delivery_id").write.partitionBy("partner", "received_date").option("lineSep", "\n").text(path))


def partner_file_manifest(spark: SparkSession, src: str) -> DataFrame:
    """Files delivered per partner and day with size, lines and digest, read back from storage so that a receiver can verify them."""
    path = work_dir(spark, "partner-files")
    write_delivery_files(read_table(spark, src, "partner_orders_raw"), path)
    return stored_file_contents(spark, path).select(
        F.col("partner").cast("string"), F.col("received_date").cast("date"), "size_bytes", "lines", "sha256", "updated_ts")


PARTNER_FILE_MANIFEST_SQL = """
WITH files AS (
    SELECT partner, CAST(timezone('UTC', received_ts) AS DATE) AS received_date, string_agg(payload || chr(10), '' ORDER BY delivery_id, payload) AS content
    FROM partner_orders_raw GROUP BY 1, 2
)
SELECT partner, received_date, strlen(content) AS size_bytes, length(content) - length(replace(content, chr(10), '')) AS lines, sha256(content) AS sha256
FROM files
"""
