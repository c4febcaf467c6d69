"""Aggregate expressions that stay null instead of failing on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cleaning import col_


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are non-null; null for fewer than two pairs or
    a constant side.  Built from ``regr_*`` so a constant column never raises."""
    xc, yc = col_(x), col_(y)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    sxy = F.regr_sxy(yc, xc)
    r = F.least(F.greatest(F.try_divide(sxy, F.sqrt(sxx * syy)), F.lit(-1.0)), F.lit(1.0))
    return F.when((F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0), r)


def pearson_kurtosis(x: str | Column) -> Column:
    """m4 / m2^2 with population moments (not excess); null for n < 2 or m2 = 0."""
    xc = col_(x)
    return F.when((F.count(xc) >= 2) & (F.var_pop(xc) > 0), F.kurtosis(xc) + F.lit(3.0))


def sample_sd(x: str | Column) -> Column:
    """Sample standard deviation (divisor n - 1); null for fewer than two values."""
    xc = col_(x)
    return F.when(F.count(xc) >= 2, F.stddev_samp(xc))


def pct_change(current: Column, previous: Column) -> Column:
    """100 * (current - previous) / previous; null when previous is 0 or either is null."""
    return F.lit(100.0) * F.try_divide(current.cast("double") - previous, previous.cast("double"))
