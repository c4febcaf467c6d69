"""Cleaning expressions: numbers from text, non-finite values, epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column) -> Column:
    """Trimmed text read as a double; empty, ``..`` or unparsable text gives null."""
    return F.trim(col_(c).cast("string")).try_cast("double")


def finite_or_null(c: str | Column) -> Column:
    """NaN and positive or negative infinity become null; other values pass."""
    x = col_(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_missing(c: str | Column, floating: bool, nonfinite: bool = True) -> Column:
    """True for a missing cell: null, or (floating columns) NaN, optionally infinity."""
    x = col_(c)
    if not floating:
        return x.isNull()
    cond = x.isNull() | F.isnan(x)
    if nonfinite:
        cond = cond | (F.abs(x) == F.lit(float("inf")))
    return cond


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a timestamp instant (UTC, independent of the session zone)."""
    return F.timestamp_seconds(col_(c))


def epoch_utc_date(c: str | Column) -> Column:
    """UTC calendar day of epoch seconds, computed without the session time zone."""
    return F.date_from_unix_date(F.floor(col_(c) / F.lit(86400)).cast("int"))


def epoch_utc_year(c: str | Column) -> Column:
    return F.year(epoch_utc_date(c))
