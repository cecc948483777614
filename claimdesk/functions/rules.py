"""Field rules of the request validators, as column predicates.

Patterns are anchored with ``\\A`` and ``\\z`` because Java's ``$`` also
matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_10 = r"\A[0-9]{10,}\z"
ASCII_LETTERS = r"\A[A-Za-z]+\z"
EMAIL = r"\A[^@\s]+@([^@\s.]+\.)+[A-Za-z]{2,}\z"
# Year, month, day: four-digit year and one separator, '-' or '/', used twice.
YMD = r"\A([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})\z"

ID_TYPES = ("student_id", "government_issued", "other")
IMAGE_TYPES = ("image/jpeg", "image/jpg", "image/png", "image/gif", "image/webp")
MAX_IMAGE_BYTES = 5 * 1024 * 1024
MAX_NOTES = 1000
MIN_DETAILS_UNITS = 10


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def non_empty(col: Column) -> Column:
    return F.length(empty_if_null(col)) > 0


def matches(col: Column, pattern: str) -> Column:
    return empty_if_null(col).rlike(pattern)


def parse_ymd(col: Column) -> Column:
    """The date written as yyyy-MM-dd or yyyy/MM/dd, NULL unless it is a real calendar date."""
    text = empty_if_null(col)
    ok = text.rlike(YMD)
    canonical = F.regexp_replace(text, "/", "-")
    return F.when(ok, F.try_to_date(canonical, "yyyy-MM-dd"))


def valid_ymd(col: Column) -> Column:
    return parse_ymd(col).isNotNull()


def utf16_units(col: Column) -> Column:
    """Length in UTF-16 code units (characters outside the basic plane count twice)."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def error_list(checks: list[tuple[str, Column, str]]) -> tuple[Column, Column]:
    """(error_fields, errors) from (field, failed, message) checks, in the given order."""
    fields = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed, _ in checks]))
    errors = F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(name).alias("parameter"), F.lit(msg).alias("message")))
        for name, failed, msg in checks]))
    return fields, errors
