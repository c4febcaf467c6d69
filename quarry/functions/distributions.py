"""Student's t tail probabilities as a vectorised (Arrow-batched) column function.

Spark SQL has no t distribution.  The two-sided p-value of t with d degrees of
freedom is the regularised incomplete beta I_x(d/2, 1/2) at x = d / (d + t^2),
evaluated here with a continued fraction (modified Lentz method) in NumPy.  It
is only ever applied to small tables of fitted statistics.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _betacf(a: float, b: float, x: float, iters: int = 300, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p_value(t: float, df: float) -> float | None:
    if t is None or df is None or not (df > 0) or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def _t_p_batch(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided_p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(t, df)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def _ship_by_value() -> None:
    """Serialise this module's functions with the UDF, so Python workers need not
    have the package installed."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t; null where t or df is null."""
    _ship_by_value()
    udf = pandas_udf(_t_p_batch, "double")  # built on use: workers import this module without a session
    p = udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)
