"""Sufficient statistics of linear models, gathered in one distributed aggregate.

For columns v_1..v_k the count, the means and the centred cross-product sums
determine every least-squares quantity: coefficients, residual
sums of squares, standard errors, penalised fits, principal components and
partial least squares.  ``gram`` computes them in one partial aggregate (per
group, e.g. per fold); only the k x k result reaches the driver, where the
small solves run in NumPy.  Moments of disjoint groups add, so the training
statistics of a fold are the total minus that fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, means and centred cross-products.  Centring inside the aggregate keeps all digits
    of columns whose mean is large against their spread."""
    names: list[str]
    n: float
    means: np.ndarray
    cross: np.ndarray
    #: Per column the scatter that rounding may leave where nothing varies.
    noise: np.ndarray | float = 0.0

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if not n:
            return self
        apart = other.means - self.means
        return Moments(self.names, n, self.means + apart * other.n / n,
                       self.cross + other.cross + np.outer(apart, apart) * self.n * other.n / n, np.maximum(self.noise, other.noise))

    def __sub__(self, other: "Moments") -> "Moments":
        n = self.n - other.n
        if n <= 0:
            return Moments(self.names, 0.0, np.zeros_like(self.means), np.zeros_like(self.cross))
        means = (self.means * self.n - other.means * other.n) / n
        apart = other.means - means
        return Moments(self.names, n, means, self.cross - other.cross - np.outer(apart, apart) * n * other.n / self.n,
                       np.maximum(self.noise, 1e-11 * np.diag(self.cross)))

    def idx(self, cols: Sequence[str]) -> list[int]:
        return [self.names.index(c) for c in cols]

    def mean(self, cols: Sequence[str]) -> np.ndarray:
        return self.means[self.idx(cols)]

    def scatter(self, a: Sequence[str], b: Sequence[str]) -> np.ndarray:
        """Centred cross-product sums: sum (a - mean a)(b - mean b); exactly 0 for a constant column."""
        ia, ib = self.idx(a), self.idx(b)
        return np.where(np.outer(self.varies[ia], self.varies[ib]), self.cross[np.ix_(ia, ib)], 0.0)

    @property
    def varies(self) -> np.ndarray:
        """Which columns vary by more than rounding."""
        return np.diag(self.cross) > self.noise


def no_moments(names: Sequence[str]) -> Moments:
    """The moments of no rows."""
    k = len(names)
    return Moments(list(names), 0.0, np.zeros(k), np.zeros((k, k)))


def gram(df: DataFrame, columns: Sequence[str], group_col: str | None = None) -> dict:
    """Moments of ``columns`` over rows where all of them are non-null, per group."""
    cols = list(columns)
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    v = [F.col(c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [F.count(F.lit(1)), *[F.avg(x) for x in v], *[F.covar_pop(v[i], v[j]) for i, j in pairs]]
    grouped = complete.groupBy(group_col) if group_col else complete.groupBy()
    out = {}
    for key, n, *values in (r if group_col else (None, *r) for r in grouped.agg(*aggs).collect()):
        moments = no_moments(cols)
        if n:
            moments.n, moments.means = float(n), np.array(values[:len(cols)])
            for (i, j), covariance in zip(pairs, values[len(cols):]):
                moments.cross[i, j] = moments.cross[j, i] = covariance * n
        out[key] = moments
    return out


def gram_per_target(df: DataFrame, predictors: Sequence[str], targets: Sequence[str],
                    group_col: str | None = None, target_name: str = "y") -> dict:
    """Moments of (predictors, y) for several targets in one aggregate.

    Each row is emitted once per target (as column ``y``) and a target's moments
    cover the rows where it and every predictor are present.  Keys are the
    target, or (target, group) when ``group_col`` is given."""
    preds = list(predictors)
    arr = F.array(*[F.struct(F.lit(t).alias("_target"), F.col(t).cast("double").alias(target_name))
                    for t in targets])
    carry = preds + ([group_col] if group_col else [])
    long = df.select(*carry, F.explode(arr).alias("_p")).select(*carry, "_p._target", f"_p.{target_name}")
    long = long.withColumn("_key", F.struct("_target", *([group_col] if group_col else [])))
    raw = gram(long, preds + [target_name], "_key")
    return {(k["_target"] if not group_col else (k["_target"], k[group_col])): v for k, v in raw.items()}


@dataclass
class LinearFit:
    """y = intercept + sum(coef_j * x_j); ``coef`` is NaN for an aliased predictor."""
    predictors: list[str]
    intercept: float
    coef: np.ndarray
    n: float = 0.0
    rss: float = float("nan")
    rank: int = 0
    cov: np.ndarray | None = None        # covariance of (intercept, slopes) estimates
    intercept_var: float = float("nan")
    gamma: np.ndarray | None = None      # standardised coefficients of penalised fits


def ols(m: Moments, predictors: Sequence[str], target: str, tol: float = 1e-10) -> LinearFit:
    """Least squares with an intercept.  A predictor that is (numerically) a linear
    combination of earlier ones is aliased: NaN coefficient, dropped from the fit."""
    preds = list(predictors)
    syy = m.scatter([target], [target])[0, 0]
    raw = m.scatter(preds, preds)
    # On the scale of correlations, so that the units of the predictors don't matter.
    spread = np.sqrt(np.diag(raw))
    unit = np.where(spread > 0, spread, 1.0)
    sxx, sxy = raw / np.outer(unit, unit), m.scatter(preds, [target])[:, 0] / unit
    kept: list[int] = []
    for j in np.flatnonzero(spread > 0).tolist():
        # The part of predictor j that the kept ones leave over.
        beside = sxx[np.ix_(kept, [j])][:, 0]
        if 1 - (beside @ np.linalg.solve(sxx[np.ix_(kept, kept)], beside) if kept else 0.0) > tol:
            kept.append(j)
    coef = np.full(len(preds), np.nan)
    xbar = m.mean(preds)
    ybar = m.mean([target])[0]
    if kept:
        beta = np.linalg.solve(sxx[np.ix_(kept, kept)], sxy[kept])
        coef[kept] = beta / unit[kept]
        rss = float(syy - sxy[kept] @ beta)
        intercept = float(ybar - xbar[kept] @ coef[kept])
        inv = np.linalg.inv(sxx[np.ix_(kept, kept)]) / np.outer(unit[kept], unit[kept])
    else:
        rss, intercept, inv = float(syy), float(ybar), np.zeros((0, 0))
    rank = len(kept) + 1
    fit = LinearFit(preds, intercept, coef, m.n, max(rss, 0.0), rank)
    dof = m.n - rank
    if dof > 0:
        s2 = fit.rss / dof
        cov = np.full((len(preds) + 1, len(preds) + 1), np.nan)
        if kept:
            xk = xbar[kept]
            slopes_cov = s2 * inv
            idx = [k + 1 for k in kept]
            cov[np.ix_(idx, idx)] = slopes_cov
            cov[0, 0] = s2 * (1.0 / m.n + xk @ inv @ xk)
            cov[0, idx] = cov[idx, 0] = -(slopes_cov @ xk)
        else:
            cov[0, 0] = s2 / m.n
        fit.cov = cov
    return fit


def sse(m: Moments, fit_predictors: Sequence[str], intercept: float, coef: np.ndarray, target: str) -> float:
    """Sum of squared errors of a linear predictor over the rows summarised by ``m``."""
    w = np.nan_to_num(np.asarray(coef, dtype=float))
    ix, iy = m.idx(list(fit_predictors)), m.names.index(target)
    spread = m.cross[iy, iy] - 2 * w @ m.cross[ix, iy] + w @ m.cross[np.ix_(ix, ix)] @ w
    return float(max(spread, 0.0) + m.n * (m.means[iy] - intercept - w @ m.means[ix]) ** 2)


def standardized(m: Moments, predictors: Sequence[str], target: str, ddof: int = 1):
    """Correlation-scale quantities: (R, c, sd, xbar, ybar) where R is the predictors'
    scatter on the standardised scale and c their scatter with the centred target."""
    sxx = m.scatter(predictors, predictors)
    sxy = m.scatter(predictors, [target])[:, 0]
    sd = np.sqrt(np.clip(np.diag(sxx), 0, None) / (m.n - ddof))
    safe = np.where(sd > 0, sd, 1.0)
    r = sxx / np.outer(safe, safe)
    c = sxy / safe
    return r, c, sd, m.mean(predictors), m.mean([target])[0]
