"""Personal data: find, profile, route, redact, mask, pseudonymise, generalise, shift, police, erase.

Detection runs the pattern detectors of :mod:`sparkwright.functions.pii` over whole texts as
column expressions. Keyed transforms (tokens, ciphers, date shifts) take their keys as
parameters; keys are turned into byte literals on the driver once, never per row in Python.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.pii import (mask_keep_last_chars, mask_keep_last_digits, redact, staff_ids,
                                       with_findings)
from sparkwright.operators.relational import spread
from sparkwright.operators.tables import in_partitions, rewrite_partitions
from sparkwright.session import stored
from sparkwright.sources.tables import read_table

AS_OF = dt.date(2024, 4, 1)
DEFAULT_KEY = "k1"
FINDING_SCHEMA = "start int, end int, info_type string, quote string"


# --- detection --------------------------------------------------------------------------------

def inspect_notes(notes: DataFrame) -> DataFrame:
    """One row per finding: note, 0-based offset, type, quoted text, likelihood LIKELY."""
    f = with_findings(notes.select("note_id", "note_text"), "note_text")
    # Exploding the findings as JSON text keeps the optimizer from pushing each field read into
    # the detector expression (which would evaluate the detectors once per output field).
    rows = f.select("note_id", F.explode(F.transform("findings", lambda x: F.to_json(x))).alias("_j"))
    parsed = rows.select("note_id", F.from_json("_j", FINDING_SCHEMA).alias("f"))
    return parsed.select("note_id", F.col("f.start").alias("start"), F.col("f.info_type").alias("info_type"),
                         F.col("f.quote").alias("quote"), F.lit("LIKELY").alias("likelihood"))


def staff_id_hotwords(notes: DataFrame) -> DataFrame:
    """Staff ids with a likelihood raised by nearby staff words."""
    return notes.select("note_id", F.inline(staff_ids(F.col("note_text"))))


def _notes_with_all_findings(notes: DataFrame) -> DataFrame:
    f = with_findings(notes, "note_text")
    return f.withColumn("_staff", staff_ids(F.col("note_text")))


def route_notes(notes: DataFrame) -> DataFrame:
    """Per note: number of findings (detectors plus staff ids) and whether it is restricted."""
    f = _notes_with_all_findings(notes)
    n = (F.size("findings") + F.size("_staff")).cast("bigint")
    return f.select("note_id", n.alias("findings"), (n > 0).alias("restricted"))


def write_routed_notes(notes: DataFrame, restricted_path: str, open_path: str) -> None:
    """Write notes with findings to the restricted table and the rest to the open table."""
    found = _notes_with_all_findings(notes)
    n = (F.size("findings") + F.size("_staff")).cast("bigint")
    flagged = stored(found.select(*notes.columns, n.alias("_n")), "routed-notes").select(
        *notes.columns, F.col("_n").alias("findings"), (F.col("_n") > 0).alias("restricted"))
    flagged.where("restricted").write.mode("overwrite").parquet(restricted_path)
    flagged.where("NOT restricted").write.mode("overwrite").parquet(open_path)


def redact_notes(notes: DataFrame) -> DataFrame:
    """Each finding replaced by ``[TYPE]`` and each staff id by ``[EMPLOYEE_ID]``."""
    f = _notes_with_all_findings(notes)
    spans = F.array_sort(F.concat(
        F.transform("findings", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                   x["info_type"].alias("label"))),
        F.transform("_staff", lambda x: F.struct(x["start"].alias("start"),
                                                 (x["start"] + F.length(x["quote"])).cast("int").alias("end"),
                                                 F.lit("EMPLOYEE_ID").alias("label")))))
    return f.select("note_id", redact(F.col("note_text"), spans).alias("redacted"))


CONTACT_PROFILE_COLUMNS = ["full_name", "email", "phone", "street_address", "postal_code"]


def profile_columns(contacts: DataFrame, notes: DataFrame) -> DataFrame:
    """Which columns hold which personal-data types: rows with a finding and their share."""
    cells = contacts.select(F.lit("customer_contacts").alias("table_name"),
                            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                               for c in CONTACT_PROFILE_COLUMNS])))
    cells = cells.unionByName(notes.select(F.lit("care_notes").alias("table_name"),
                                           F.lit("note_text").alias("column_name"), F.col("note_text").alias("value")))
    found = with_findings(cells, "value")
    types = found.select("table_name", "column_name",
                         F.explode(F.array_distinct(F.transform("findings", lambda x: x["info_type"]))).alias("info_type"))
    counts = types.groupBy("table_name", "column_name", "info_type").agg(F.count(F.lit(1)).alias("rows_with_finding"))
    totals = (contacts.select(F.lit("customer_contacts").alias("table_name"))
              .unionByName(notes.select(F.lit("care_notes").alias("table_name")))
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("total_rows")))
    return (counts.join(F.broadcast(totals), "table_name")  # one row per profiled table
            .withColumn("share", F.col("rows_with_finding") / F.col("total_rows")))


# --- de-identification ------------------------------------------------------------------------

def mask_contacts(contacts: DataFrame) -> DataFrame:
    """Phones masked to their last four digits and emails to their last four characters."""
    return contacts.select("contact_id", mask_keep_last_digits(F.col("phone")).alias("phone_masked"),
                           mask_keep_last_chars(F.col("email")).alias("email_masked"))


def _pad_key(key: bytes) -> bytes:
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    return key.ljust(64, b"\0")


def hmac_sha256_hex(msg: Column, key: str | bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 of ``msg`` (UTF-8) under ``key``, built from two SHA-256 calls."""
    k = _pad_key(key.encode() if isinstance(key, str) else key)
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), msg.cast("binary")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def cipher_key(key: str) -> bytes:
    """The second (encryption) key derived from the token key: 16 bytes for AES-128."""
    return hashlib.sha256(b"cipher|" + key.encode()).digest()[:16]


def normalized_email(c: Column) -> Column:
    """Trimmed, lower-cased email; NULL when empty."""
    n = F.lower(F.trim(c))
    return F.when(n != "", n)


def pseudonymize_contacts(contacts: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Stable joinable email tokens (HMAC) and a deterministic, reversible cipher (AES-GCM).

    The GCM nonce is taken from an HMAC of the email under the cipher key, so equal emails give
    equal ciphers while different emails never share a nonce.
    """
    norm = normalized_email(F.col("email"))
    ck = cipher_key(key)
    iv = F.substring(F.unhex(hmac_sha256_hex(norm, ck)), 1, 12)
    cipher = F.base64(F.aes_encrypt(norm.cast("binary"), F.lit(ck), F.lit("GCM"), F.lit("DEFAULT"), iv))
    return contacts.select("contact_id", "brand_id", hmac_sha256_hex(norm, key).alias("email_token"),
                           F.when(norm.isNotNull(), cipher).alias("email_cipher"))


def decrypt_email(cipher: Column, key: str = DEFAULT_KEY) -> Column:
    """The normalised email back from its cipher."""
    return F.aes_decrypt(F.unbase64(cipher), F.lit(cipher_key(key)), F.lit("GCM")).cast("string")


def age_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    before_birthday = (F.lit(as_of.month) < F.month(birth)) | (
        (F.lit(as_of.month) == F.month(birth)) & (F.lit(as_of.day) < F.dayofmonth(birth)))
    return F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    """Ten-year age band label ('<20', '20-29', ..., '80+')."""
    band = F.when(age < 20, "<20")
    for lo in range(20, 80, 10):
        band = band.when(age < lo + 10, f"{lo}-{lo + 9}")
    return band.otherwise("80+")


def generalize_contacts(contacts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Age band and three-character postal prefix per contact."""
    age = age_years(F.col("birth_date"), as_of)
    return contacts.select("contact_id", F.when(F.col("birth_date").isNotNull(), age_band(age)).alias("age_band"),
                           F.upper(F.substring(F.trim("postal_code"), 1, 3)).alias("postal_prefix"))


def shift_days(key: str, *subject: Column, spread: int = 30) -> Column:
    """One secret offset in [-spread, spread] days per subject, from a keyed SHA-256."""
    h = F.sha2(F.concat_ws("|", F.lit(key), *subject), 256)
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % (2 * spread + 1) - spread).cast("int")


def date_shift_contacts(contacts: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Per-subject secret day offset applied to birth date and update time."""
    s = shift_days(key, F.col("brand_id"), F.col("source_customer_id"))
    return contacts.select("contact_id", s.alias("shift_days"),
                           F.date_add("birth_date", s).alias("birth_date_shifted"),
                           F.timestamp_add("DAY", s, F.col("updated_ts")).alias("updated_ts_shifted"))


# --- access policies --------------------------------------------------------------------------

PERSONAL_TAG = "personal"
CONTACT_PERSONAL_COLUMNS = ["full_name", "email", "phone", "birth_date", "street_address"]
CLEARED_ROLES = {"privacy_officer"}


def tag_columns(df: DataFrame, columns: list[str], tag: str = PERSONAL_TAG) -> DataFrame:
    """Attach a policy tag to columns (kept in the schema's field metadata)."""
    return df.select(*[F.col(c).alias(c, metadata={"policy_tag": tag}) if c in columns else F.col(c)
                       for c in df.columns])


def apply_column_policy(df: DataFrame, role: str, cleared: set[str] = CLEARED_ROLES) -> DataFrame:
    """Tagged columns read as NULL unless ``role`` is cleared; other columns pass unchanged."""
    if role in cleared:
        return df
    return df.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.metadata.get("policy_tag") == PERSONAL_TAG
                       else F.col(f.name) for f in df.schema.fields])


def contact_grants() -> dict[str, Column]:
    """Row grants per group. A NULL predicate grants nothing."""
    return {
        "brand_a_team": F.col("brand_id") == "brand_a",
        "brand_b_team": F.col("brand_id") == "brand_b",
        "brand_c_team": F.col("brand_id") == "brand_c",
        "europe_team": F.col("country_code").isin("GB", "DE", "FR"),
    }


def apply_row_policy(df: DataFrame, groups: list[str], grants: dict[str, Column]) -> DataFrame:
    """Rows visible to any of ``groups``; unknown groups grant nothing; no grant means no rows."""
    preds = [F.coalesce(grants[g], F.lit(False)) for g in groups if g in grants]
    visible = F.lit(False)
    for p in preds:
        visible = visible | p
    return df.where(visible)


# --- erasure ----------------------------------------------------------------------------------

def erase(df: DataFrame, tombstones: DataFrame, subject: Column) -> DataFrame:
    """Rows whose subject is not on the tombstone list (``tombstones``: one column subject_id)."""
    return df.withColumn("_subject", subject).join(
        tombstones.select(F.col("subject_id").alias("_subject")).distinct(), "_subject", "left_anti").drop("_subject")


def erase_from_table(spark: SparkSession, path: str, partition_col: str, subject: Column,
                     tombstones: DataFrame) -> dict[str, int]:
    """Remove listed subjects from a partitioned Parquet table, rewriting only partitions that hold them."""
    table = spark.read.parquet(path)
    ids = tombstones.select(F.col("subject_id").alias("_subject")).distinct()
    before = (table.withColumn("_subject", subject).join(ids.withColumn("_listed", F.lit(True)), "_subject", "left")
              .groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"), F.count("_listed").alias("listed")).collect())
    touched = [r[partition_col] for r in before if r.listed]  # partition values only
    if touched:
        rewrite_partitions(path, partition_col, touched, erase(table.where(in_partitions(partition_col, touched)), tombstones, subject))
    after = spark.read.parquet(path)
    left = (after.withColumn("_subject", subject).join(ids.withColumn("_listed", F.lit(True)), "_subject", "left")
            .agg(F.count(F.lit(1)).alias("n"), F.count("_listed").alias("listed")).first())
    if left.listed:
        raise RuntimeError(f"{left.listed} rows of listed subjects remain in {path}")
    return {"rows_before": sum(r.n for r in before), "rows_removed": sum(r.listed for r in before), "rows_after": left.n,
            "listed_remaining": left.listed}


def erase_subjects(spark: SparkSession, tables: dict[str, tuple[str, str, Column]], tombstones: DataFrame,
                   tombstone_path: str) -> DataFrame:
    """Erase listed subjects from several partitioned tables, keep the list, verify none remain.

    ``tables`` maps a table name to (path, partition column, subject expression).
    """
    tombstones.write.mode("append").parquet(tombstone_path)
    kept = spark.read.parquet(tombstone_path)
    rows = []
    for name, (path, part, subject) in tables.items():
        r = erase_from_table(spark, path, part, subject, kept)
        rows.append((name, r["rows_before"], r["rows_removed"], r["rows_after"], r["listed_remaining"]))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, "
                                       "rows_after bigint, listed_remaining bigint")


# --- entry points -----------------------------------------------------------------------------

def _notes(spark, src):
    return spread(read_table(spark, src, "care_notes"))


def _contacts(spark, src):
    return read_table(spark, src, "customer_contacts")


def pii_inspect_notes(spark: SparkSession, src: str) -> DataFrame:
    """Personal-data findings in every care note."""
    return inspect_notes(_notes(spark, src))


def pii_staff_id_hotword(spark: SparkSession, src: str) -> DataFrame:
    """Staff ids in care notes with their likelihood."""
    return staff_id_hotwords(_notes(spark, src))


def pii_profile_columns(spark: SparkSession, src: str) -> DataFrame:
    """Which contact and note columns hold which personal-data types."""
    return profile_columns(spread(_contacts(spark, src)), _notes(spark, src))


def pii_route_notes(spark: SparkSession, src: str) -> DataFrame:
    """Finding count and restricted flag per care note."""
    return route_notes(_notes(spark, src))


def pii_redact_notes(spark: SparkSession, src: str) -> DataFrame:
    """Care notes with every finding replaced by its type in brackets."""
    return redact_notes(_notes(spark, src))


def pii_mask_contacts(spark: SparkSession, src: str) -> DataFrame:
    """Masked phone and email per contact."""
    return mask_contacts(_contacts(spark, src))


def pii_pseudonymize_contacts(spark: SparkSession, src: str) -> DataFrame:
    """Email token and reversible email cipher per contact."""
    return pseudonymize_contacts(_contacts(spark, src))


def pii_generalize_age(spark: SparkSession, src: str) -> DataFrame:
    """Age band and postal prefix per contact."""
    return generalize_contacts(_contacts(spark, src))


def pii_date_shift(spark: SparkSession, src: str) -> DataFrame:
    """Shifted birth date and update time per contact."""
    return date_shift_contacts(_contacts(spark, src))


def policy_column_view(spark: SparkSession, src: str, role: str = "analyst") -> DataFrame:
    """Contacts as a reader with ``role`` sees them (personal columns NULL unless cleared)."""
    return apply_column_policy(tag_columns(_contacts(spark, src), CONTACT_PERSONAL_COLUMNS), role)


def policy_row_filter(spark: SparkSession, src: str, groups: list[str] | None = None) -> DataFrame:
    """Contacts visible to the caller's ``groups`` (by default brand A's team); no groups see no rows."""
    visible = apply_row_policy(_contacts(spark, src), ["brand_a_team"] if groups is None else groups, contact_grants())
    return visible.select("contact_id", "brand_id", "country_code")


# --- reference SQL (DuckDB dialect) -------------------------------------------------------------

PII_MASK_CONTACTS_SQL = """
SELECT contact_id,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) <= 4 THEN phone
            ELSE reverse(regexp_extract(reverse(phone), '^((?:[^0-9]*[0-9]){4})', 1)
                 || translate(substr(reverse(phone), length(regexp_extract(reverse(phone), '^((?:[^0-9]*[0-9]){4})', 1)) + 1),
                              '0123456789', '##########')) END AS phone_masked,
       CASE WHEN length(email) <= 4 THEN email ELSE repeat('*', length(email) - 4) || right(email, 4) END AS email_masked
FROM customer_contacts
"""

PII_GENERALIZE_AGE_SQL = """
WITH a AS (
  SELECT contact_id, postal_code, birth_date,
         2024 - year(birth_date) - CASE WHEN 4 < month(birth_date) OR (4 = month(birth_date) AND 1 < day(birth_date)) THEN 1 ELSE 0 END AS age
  FROM customer_contacts
)
SELECT contact_id,
       CASE WHEN birth_date IS NULL THEN NULL WHEN age < 20 THEN '<20' WHEN age >= 80 THEN '80+'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       upper(substr(trim(postal_code), 1, 3)) AS postal_prefix
FROM a
"""

PII_DATE_SHIFT_SQL = """
WITH s AS (
  SELECT contact_id, birth_date, updated_ts,
         CAST(CAST(('0x' || substr(sha256('k1|' || brand_id || '|' || source_customer_id), 1, 8)) AS UBIGINT) % 61 AS INTEGER) - 30 AS shift_days
  FROM customer_contacts
)
SELECT contact_id, shift_days, CAST(birth_date + shift_days AS DATE) AS birth_date_shifted,
       updated_ts + to_days(shift_days) AS updated_ts_shifted
FROM s
"""

POLICY_COLUMN_VIEW_SQL = """
SELECT contact_id, brand_id, source_customer_id, CAST(NULL AS VARCHAR) AS full_name, CAST(NULL AS VARCHAR) AS email,
       CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS DATE) AS birth_date, country_code, postal_code,
       CAST(NULL AS VARCHAR) AS street_address, marketing_opt_in, updated_ts
FROM customer_contacts
"""

POLICY_ROW_FILTER_SQL = """
SELECT contact_id, brand_id, country_code FROM customer_contacts WHERE brand_id = 'brand_a'
"""
