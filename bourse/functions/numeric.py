"""Null-safe arithmetic used across the jobs (ANSI mode raises on x/0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    return F.nanvl(col, F.lit(None).cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def pct_change(cur: Column, base: Column) -> Column:
    """(cur - base) / base * 100, null on a null or zero base."""
    return safe_div(cur - base, base) * 100.0


def ratio_change_pct(last: Column, first: Column) -> Column:
    """(last / first - 1) * 100, 0 when first is 0."""
    return F.when(first == 0, F.lit(0.0)).otherwise((last / first - 1.0) * 100.0)


def truncate_to_long(col: Column) -> Column:
    """Truncate a double toward zero to bigint; NaN and null become null."""
    return F.when(~F.isnan(col), col).cast("bigint")


def epoch_ns_to_date(col: Column) -> Column:
    """UTC calendar date of epoch nanoseconds (independent of session zone)."""
    day = F.floor(col / F.lit(86_400_000_000_000)).cast("int")
    return F.date_from_unix_date(day)


def epoch_ms_to_date(col: Column) -> Column:
    day = F.floor(col / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(day)


def epoch_s_to_date(col: Column) -> Column:
    day = F.floor(col / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(day)
