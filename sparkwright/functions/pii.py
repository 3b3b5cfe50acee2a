"""Personal-data detectors as column expressions over whole texts.

Each detector is a regular expression plus an optional checksum. Findings carry a 0-based
character offset: ``regexp_extract_all`` gives the matches and ``split`` on the same pattern
gives the text between them, so offsets are running sums of piece and match lengths. All work
is per row (higher-order functions), so detection needs no shuffle and scales with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match must not touch a letter or digit on either side.
_L = r"(?<![\p{L}\p{N}])"
_R = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# Detector patterns in the order they are tried; a later type's match overlapping an earlier
# type's finding is dropped.
DETECTORS: list[tuple[str, str]] = [
    ("CREDIT_CARD_NUMBER", _L + r"(?:[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}|[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}|[0-9]{16})" + _R),
    ("IBAN_CODE", _L + r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}" + _R),
    ("US_SOCIAL_SECURITY_NUMBER", _L + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _R),
    ("EMAIL_ADDRESS", _L + r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}" + _R),
    ("PHONE_NUMBER", _L + r"(?:\+1[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}" + _R),
    ("IP_ADDRESS", _L + r"(?:" + _OCTET + r"\.){3}" + _OCTET + _R),
    ("MAC_ADDRESS", _L + r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}" + _R),
]

STAFF_ID = r"EMP-[0-9]{5}(?![0-9])"
STAFF_WORDS = r"(?i)(employee|staff|worker|payroll)"
STAFF_CONTEXT_CHARS = 20

_FINDING = "struct<start:int,end:int,info_type:string,quote:string>"


def matches_with_offsets(text: Column, pattern: str) -> Column:
    """array<struct<start:int, quote:string>> of the non-overlapping matches of ``pattern``."""
    quotes = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.split(text, pattern, -1)
    length_sum = lambda arr: F.aggregate(arr, F.lit(0), lambda acc, s: acc + F.length(s))
    return F.coalesce(F.transform(quotes, lambda q, i: F.struct(
        (length_sum(F.slice(pieces, 1, i + 1)) + length_sum(F.slice(quotes, 1, i))).cast("int").alias("start"),
        q.alias("quote"))), F.array().cast("array<struct<start:int,quote:string>>"))


def _digits(q: Column) -> Column:
    return F.regexp_replace(q, "[^0-9]", "")


def luhn_valid(q: Column) -> Column:
    """Luhn checksum over the digits of ``q``."""
    d = _digits(q)
    n = F.length(d)

    def step(acc, i):
        digit = d.substr(n - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, F.when(digit * 2 > 9, digit * 2 - 9).otherwise(digit * 2)).otherwise(digit)
        return acc + doubled

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step)
    return (total % 10) == 0


def iban_valid(q: Column) -> Column:
    """ISO 13616 check: move the first four characters to the end, letters to 10..35, mod 97 = 1."""
    r = F.concat(q.substr(F.lit(5), F.length(q)), q.substr(F.lit(1), F.lit(4)))

    def step(acc, i):
        c = r.substr(i, F.lit(1))
        is_digit = c.rlike("^[0-9]$")
        return F.when(is_digit, (acc * 10 + c.cast("int")) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(r)), F.lit(0), step) == 1


_CHECKS = {"CREDIT_CARD_NUMBER": luhn_valid, "IBAN_CODE": iban_valid}


def findings(text: Column) -> Column:
    """array<struct<start, end, info_type, quote>> of the detectors' findings, sorted by start.

    Every type's matches are computed independently from the text, concatenated in type order, and
    one left-to-right pass keeps a match only if it overlaps no finding kept before it. Each
    match list is referenced once, so the expression stays linear in the number of types.
    """
    typed = []
    for info_type, pattern in DETECTORS:
        ms = matches_with_offsets(text, pattern)
        check = _CHECKS.get(info_type)
        if check is not None:
            ms = _checked(ms, check)
        typed.append(_as_findings(ms, info_type))
    empty = F.array().cast(f"array<{_FINDING}>")

    def keep(acc, m):
        clash = F.exists(acc, lambda k: (m["start"] < k["end"]) & (k["start"] < m["end"]))
        return F.when(clash, acc).otherwise(F.concat(acc, F.array(m)))

    return F.array_sort(F.aggregate(F.concat(*typed), empty, keep))


def _checked(ms: Column, check) -> Column:
    return F.filter(ms, lambda m: check(m["quote"]))


def _as_findings(ms: Column, info_type: str) -> Column:
    return F.transform(ms, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["quote"])).cast("int").alias("end"),
        F.lit(info_type).alias("info_type"), m["quote"].alias("quote")))


def with_findings(df: DataFrame, text_col: str, out_col: str = "findings") -> DataFrame:
    """Add ``out_col`` with the findings of :func:`findings` for ``text_col``."""
    return df.withColumn(out_col, findings(F.col(text_col)))


def staff_ids(text: Column) -> Column:
    """Staff ids EMP-nnnnn with likelihood VERY_LIKELY when a staff word lies within 20 characters."""
    ms = matches_with_offsets(text, STAFF_ID)
    n = STAFF_CONTEXT_CHARS

    def likelihood(m):
        begin = F.greatest(m["start"] - n, F.lit(0))
        before = text.substr(begin + 1, m["start"] - begin)
        after = text.substr(m["start"] + F.length(m["quote"]) + 1, F.lit(n))
        return F.when(before.rlike(STAFF_WORDS) | after.rlike(STAFF_WORDS), "VERY_LIKELY").otherwise("POSSIBLE")

    return F.transform(ms, lambda m: F.struct(m["start"].alias("start"), m["quote"].alias("quote"),
                                              likelihood(m).alias("likelihood")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span (start, end, label) of a start-sorted array by ``[label]``; overlapping
    later spans are skipped. Everything else, white space and Unicode included, is unchanged."""
    init = F.struct(F.lit("").alias("out"), F.lit(0).alias("pos"))

    def step(acc, s):
        take = s["start"] >= acc["pos"]
        piece = text.substr(acc["pos"] + 1, s["start"] - acc["pos"])
        return F.when(take, F.struct(F.concat(acc["out"], piece, F.lit("["), s["label"], F.lit("]")).alias("out"),
                                     s["end"].alias("pos"))).otherwise(acc)

    done = F.aggregate(spans, init, step)
    return F.concat(done["out"], text.substr(done["pos"] + 1, F.length(text) + 1))


def mask_keep_last_digits(c: Column, keep: int = 4, mask: str = "#") -> Column:
    """Every digit but the last ``keep`` digits becomes ``mask``; other characters stay."""
    r = F.reverse(c)
    head = F.regexp_extract(r, r"^((?:[^0-9]*[0-9]){%d})" % keep, 1)
    rest = r.substr(F.length(head) + 1, F.length(r) + 1)
    masked = F.reverse(F.concat(head, F.translate(rest, "0123456789", mask * 10)))
    n_digits = F.length(F.regexp_replace(c, "[^0-9]", ""))
    return F.when(n_digits <= keep, c).otherwise(masked)


def mask_keep_last_chars(c: Column, keep: int = 4, mask: str = "*") -> Column:
    """Every character but the last ``keep`` becomes ``mask``; short strings stay unchanged."""
    n = F.length(c)
    return F.when(n <= keep, c).otherwise(F.concat(F.repeat(F.lit(mask), n - keep), c.substr(n - keep + 1, F.lit(keep))))
