"""One-predictor least squares and correlation tests as aggregate expressions.

Every statistic comes from the ``regr_*`` aggregates (count, means, centred sums
of squares and cross-products), so a group of any size costs one partial
aggregate and the maths on the small result is column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import t_p_value

Z_975 = 1.959964  # standard normal quantile for a 95% two-sided interval


def simple_fit_sums(df: DataFrame, group_cols: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Per group: n, x mean, y mean, Sxx, Syy, Sxy over rows where both are non-null."""
    yc, xc = F.col(y), F.col(x)
    return df.groupBy(*group_cols).agg(
        F.regr_count(yc, xc).alias("n"), F.regr_avgx(yc, xc).alias("xbar"),
        F.regr_avgy(yc, xc).alias("ybar"), F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"))


def simple_fit_stats(sums: DataFrame, fit_constant_outcome: bool = False) -> DataFrame:
    """Adds the fitted line and its inference to ``simple_fit_sums`` output.

    Everything is null for n < 3 or a constant variable; the interval for r
    needs n >= 4.  With ``fit_constant_outcome``, a constant y gets its flat line:
    slope 0, no residuals, and null for r and the statistics that divide by them."""
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    ok = (n >= 3) & (sxx > 0)
    if not fit_constant_outcome:
        ok = ok & (syy > 0)
    nd = n.cast("double")
    slope = sxy / sxx
    intercept = F.col("ybar") - slope * F.col("xbar")
    rss = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    sigma2 = rss / (nd - 2)
    r = F.when(syy > 0, F.least(F.greatest(F.try_divide(sxy, F.sqrt(sxx * syy)), F.lit(-1.0)), F.lit(1.0)))
    slope_se = F.sqrt(sigma2 / sxx)
    intercept_se = F.sqrt(sigma2 * (F.lit(1.0) / nd + F.col("xbar") * F.col("xbar") / sxx))
    t = F.try_divide(slope, slope_se)
    out = sums.select(
        "*",
        F.when(ok, r).alias("r"), F.when(ok, intercept).alias("intercept"),
        F.when(ok, slope).alias("slope"), F.when(ok, intercept_se).alias("intercept_se"),
        F.when(ok, slope_se).alias("slope_se"), F.when(ok, t).alias("t"),
        F.when(ok, rss).alias("rss"), F.when(ok, F.sqrt(sigma2)).alias("sigma"),
        F.when(ok, r * r).alias("r2"))
    zr = F.atanh(F.col("r"))
    half = F.lit(Z_975) / F.sqrt(nd - 3)
    ci_ok = (n >= 4) & F.col("r").isNotNull() & (F.abs(F.col("r")) < 1)
    return out.select(
        "*",
        F.when(ok, (n - 2)).alias("df"),
        t_p_value(F.col("t"), F.when(ok, n - 2)).alias("p_value"),
        F.when(ci_ok, F.tanh(zr - half)).alias("conf_low"),
        F.when(ci_ok, F.tanh(zr + half)).alias("conf_high"),
        F.when(ok, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (nd - 1) / (nd - 2)).alias("adj_r2"),
    )


def long_pairs(df: DataFrame, outcomes: Sequence[str], exposures: Sequence[str],
               carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row and (outcome, exposure) pair with both values present:
    (outcome, exposure, x, y, *carry)."""
    pairs = F.array(*[F.struct(F.lit(o).alias("outcome"), F.lit(e).alias("exposure"),
                               F.col(e).cast("double").alias("x"), F.col(o).cast("double").alias("y"))
                      for o in outcomes for e in exposures])
    return (df.select(*carry, F.explode(pairs).alias("p"))
            .select("p.outcome", "p.exposure", "p.x", "p.y", *carry)
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
