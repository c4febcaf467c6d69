"""Linear model families fitted from Gram moments: forward selection, ridge, lasso,
principal-components and partial least squares regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quarry.models.gram import LinearFit, Moments, ols, standardized


def forward_path(m: Moments, predictors: Sequence[str], target: str, max_size: int | None = None
                 ) -> list[tuple[int, str, float]]:
    """(size, added, rss) along greedy forward selection; ties go to the earlier predictor."""
    preds = list(predictors)
    chosen: list[str] = []
    out = []
    for size in range(1, (max_size or len(preds)) + 1):
        best = None
        for p in preds:
            if p in chosen:
                continue
            rss = ols(m, chosen + [p], target).rss
            if best is None or rss < best[1] - 1e-12 * max(abs(best[1]), 1.0):
                best = (p, rss)
        if best is None:
            break
        chosen.append(best[0])
        out.append((size, best[0], best[1]))
    return out


def _from_standardized(gamma: np.ndarray, sd: np.ndarray, xbar: np.ndarray, ybar: float,
                       predictors: Sequence[str]) -> LinearFit:
    coef = np.where(sd > 0, gamma / np.where(sd > 0, sd, 1.0), 0.0)
    return LinearFit(list(predictors), float(ybar - xbar @ coef), coef)


def ridge(m: Moments, predictors: Sequence[str], target: str, lam: float) -> LinearFit:
    """Minimises (1/2n) sum(residual^2) + lam * sum((s_j b_j)^2) / 2 with s_j the
    population standard deviation of predictor j; the intercept is not penalised."""
    r, c, sd, xbar, ybar = standardized(m, predictors, target, ddof=0)
    n = m.n
    active = sd > 0
    gamma = np.zeros(len(sd))
    if active.any():
        ra = r[np.ix_(active, active)] / n
        gamma[active] = np.linalg.solve(ra + lam * np.eye(active.sum()), c[active] / n)
    return _from_standardized(gamma, sd, xbar, ybar, predictors)


def lasso(m: Moments, predictors: Sequence[str], target: str, lam: float, tol: float = 1e-13,
          max_iter: int = 100_000, start: np.ndarray | None = None) -> LinearFit:
    """Minimises (1/2n) sum(residual^2) + lam * sum|s_j b_j| by cyclic coordinate
    descent on the standardised Gram matrix."""
    r, c, sd, xbar, ybar = standardized(m, predictors, target, ddof=0)
    n = m.n
    q = r / n          # equals the correlation matrix for non-constant predictors
    b = c / n
    gamma = np.zeros(len(sd)) if start is None else start.copy()
    active = np.where(sd > 0)[0]
    for _ in range(max_iter):
        delta = 0.0
        for j in active:
            rho = b[j] - q[j] @ gamma + q[j, j] * gamma[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / q[j, j]
            delta = max(delta, abs(new - gamma[j]))
            gamma[j] = new
        if delta < tol:
            break
    fit = _from_standardized(gamma, sd, xbar, ybar, predictors)
    fit.rank = int(np.count_nonzero(gamma))
    fit.gamma = gamma
    return fit


def pcr(m: Moments, predictors: Sequence[str], target: str, ncomp: int) -> LinearFit:
    """Regression on the k leading principal components of the standardised
    predictors (correlation matrix), mapped back to the original scale."""
    r, c, sd, xbar, ybar = standardized(m, predictors, target, ddof=1)
    corr = r / (m.n - 1)
    vals, vecs = np.linalg.eigh(corr)
    # A component without variance, as constant or repeated predictors leave, explains nothing.
    order = [i for i in np.argsort(vals)[::-1] if vals[i] > 1e-10]
    v = vecs[:, order[:ncomp]]
    # scores T = Z V; T'T = V' Z'Z V, T'y = V' Z'y
    ztz = r
    zty = c
    tt = v.T @ ztz @ v
    alpha = np.linalg.solve(tt, v.T @ zty)
    gamma = v @ alpha
    return _from_standardized(gamma, sd, xbar, ybar, predictors)


def pls(m: Moments, predictors: Sequence[str], target: str, ncomp: int) -> LinearFit:
    """Single-response partial least squares (NIPALS-equivalent kernel form) on
    standardised predictors and a centred target."""
    r, c, sd, xbar, ybar = standardized(m, predictors, target, ddof=1)
    xtx = r.copy()
    xty = c.copy()
    p_dim = len(sd)
    rs, ps, qs = [], [], []
    for _ in range(ncomp):
        norm = np.linalg.norm(xty)
        if norm <= 1e-300:
            break
        w = xty / norm
        rv = w.copy()
        for rj, pj in zip(rs, ps):
            rv = rv - (pj @ w) * rj
        tt = rv @ xtx @ rv
        if tt <= 1e-300:
            break
        pv = xtx @ rv / tt
        qv = (xty @ rv) / tt
        xty = xty - pv * qv * tt
        rs.append(rv)
        ps.append(pv)
        qs.append(qv)
    gamma = np.zeros(p_dim)
    for rv, qv in zip(rs, qs):
        gamma = gamma + rv * qv
    return _from_standardized(gamma, sd, xbar, ybar, predictors)


def intercept_only(m: Moments, predictors: Sequence[str], target: str) -> LinearFit:
    return LinearFit(list(predictors), float(m.mean([target])[0]), np.zeros(len(predictors)))
