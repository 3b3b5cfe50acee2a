"""Keys, money and small helpers, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BRANDS = ("brand_a", "brand_b", "brand_c")


def hash_key(prefix: str | Column, value: Column) -> Column:
    """Lower-case hex SHA-256 of ``prefix || '|' || value``; NULL when value is NULL.

    ``concat`` (not ``concat_ws``) keeps NULL ids NULL, so guests do not share one key.
    """
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.sha2(F.concat(p, F.lit("|"), value), 256)


def packed(text: Column) -> Column:
    """Text as bytes for a shuffle: a hex digest takes half its length, which shuffle compression can't reach.

    Different texts stay different, and :func:`unpacked` gives the text back.
    """
    digest = text.rlike("^[0-9a-f]{64}$")
    return F.when(digest, F.concat(F.lit(b"\1"), F.unhex(text))).otherwise(F.concat(F.lit(b"\0"), text.cast("binary")))


def unpacked(data: Column) -> Column:
    """The text that :func:`packed` was given."""
    rest = F.substring(data, 2, 1 << 30)
    return F.when(F.substring(data, 1, 1) == F.lit(b"\1"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def money(c: Column) -> Column:
    """Round to cents, half away from zero, typed decimal(38,2)."""
    return F.round(c, 2).cast("decimal(38,2)")


def cents(c: Column) -> Column:
    """A 2-place amount as a narrow decimal, so products stay exact (no precision loss)."""
    return c.cast("decimal(28,2)")


def fraction(c: Column) -> Column:
    """A fraction (discount, rate) as an exact 4-place decimal."""
    return c.cast("decimal(9,4)")


def discounted(amount: Column, discount: Column) -> Column:
    """amount × (1 − coalesce(discount, 0)) rounded to cents, exact decimal arithmetic."""
    keep = (F.lit(1) - F.coalesce(fraction(discount), F.lit(0).cast("decimal(9,4)"))).cast("decimal(10,4)")
    return money(cents(amount) * keep)


def converted(amount: Column, rate: Column) -> Column:
    """amount × exchange rate rounded to cents, exact decimal arithmetic."""
    return money(cents(amount) * rate.cast("decimal(10,4)"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def clean_channel(c: Column) -> Column:
    """upper(trim(channel)) when it is PHYSICAL or DIGITAL, else UNKNOWN."""
    u = F.upper(F.trim(c))
    return F.when(u.isin("PHYSICAL", "DIGITAL"), u).otherwise(F.lit("UNKNOWN"))


def title_case_first(c: Column) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case (``apparel `` → ``Apparel``)."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
