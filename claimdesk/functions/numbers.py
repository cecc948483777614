"""Rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_percent(part: Column, whole: Column) -> Column:
    """floor(part / whole * 100 + 0.5) in double precision, dividing first; 0 if whole is 0.

    Dividing first keeps the reports' arithmetic: 29 of 200 gives 14.
    """
    ratio = F.try_divide(part.cast("double"), whole.cast("double"))
    return F.coalesce(F.floor(ratio * F.lit(100.0) + F.lit(0.5)), F.lit(0)).cast("bigint")


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded half up to one decimal, computed exactly.

    Uses integer arithmetic: round(1000 * part / whole) = floor((2000 * part
    + whole) / (2 * whole)), then divides by 10.
    """
    p = part.cast("bigint")
    w = whole.cast("bigint")
    tenths = F.floor((p * 2000 + w) / (w * 2))
    return F.when(w > 0, tenths / F.lit(10.0)).cast("double")


def exact_mean(values: Column, scale: int = 4) -> Column:
    """Mean of integer values rounded half up to ``scale`` decimals, as a double.

    Sum and count are divided as decimals so the rounding is not disturbed by
    binary floating point.
    """
    total = F.sum(values).cast("decimal(20,0)")
    n = F.count(values).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), scale).cast("double")
