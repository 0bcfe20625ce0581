"""Small Column builders. All are built-in Spark expressions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column, den: Column, zero: Column | float | None = 0.0) -> Column:
    """num / den as a double; `zero` (0.0 by default, or null) when den is 0 or null."""
    fallback = F.lit(zero).cast("double") if not isinstance(zero, Column) else zero
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    """(1 + b^2) P R / (b^2 P + R), 0 when the denominator is 0."""
    b2 = float(beta) ** 2
    return safe_div((1.0 + b2) * precision * recall, b2 * precision + recall)


def trimmed(c: str | Column) -> Column:
    """Text without outer white space of any kind, ASCII or not."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    """Null for NaN, the value otherwise; numbers are returned as doubles."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int = 20) -> Column:
    """1-based bin of x among `bins` equal-width bins spanning [lo, hi].

    Bins are closed on the left; the maximum falls in the last bin. A constant
    column (lo == hi) puts every value in bin 1.
    """
    raw = F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)).cast("int") + 1
    # `least` skips nulls, so a missing x is kept null explicitly.
    return F.when(x.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(bins), raw))


def at_least_decimal(score: Column, k: int, scale: int = 10) -> Column:
    """score >= k/scale with the cut-off built from integers, never by repeated addition.

    k / scale is the double nearest the decimal cut-off, the same double a stored
    decimal score holds, so a score of 0.7 meets the cut-off 0.7.
    """
    return score >= F.lit(k / scale)


def score_bin(score: Column, bins: int = 10) -> Column:
    """Bin b covering [(b-1)/bins, b/bins) for a score in [0, 1]; 1.0 falls in bin `bins`.

    The bin is 1 plus the number of interior cut-offs the score meets, so every edge is
    compared exactly as `at_least_decimal` compares it.
    """
    hits = [at_least_decimal(score, k, bins).cast("int") for k in range(1, bins)]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total + 1
