"""Speech and inequality study: linear model families on the modelling table.

Each target (poverty, gini, income share) is fitted on its complete rows, those
where it and all eight predictors are present.  The fits need only the Gram
moments of the nine columns, one distributed aggregate per target; the small
solves run on the driver and the results come back as tidy tables.  A target without
complete rows keeps its rows in every table, with null statistics.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quarry.functions.distributions import t_two_sided_p_value
from quarry.models.gram import Moments, gram_per_target, no_moments, ols
from quarry.models.linear import forward_path, lasso, pcr, pls, ridge
from quarry.plans.panel import PREDICTORS, TARGETS, model_rows

INTERCEPT = "(intercept)"
TERMS = [INTERCEPT, *PREDICTORS]
PCR_COMPONENTS = {"poverty": 6, "gini": 2, "income_share": 3}
PLS_COMPONENTS = {"poverty": 2, "gini": 1, "income_share": 1}
PENALTY = 0.1


def all_target_moments(df: DataFrame) -> dict[str, Moments]:
    """Moments of the eight predictors and each target over its complete rows (one job).
    The target column is named after the target."""
    got = gram_per_target(df, PREDICTORS, TARGETS, target_name="y")
    out = {}
    for t in TARGETS:
        m = got.get(t) or no_moments(PREDICTORS + ["y"])
        out[t] = replace(m, names=PREDICTORS + [t])
    return out


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) or math.isinf(x) else x


def ols_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    moments = all_target_moments(model_rows(spark, tables_dir))
    rows = []
    for target in TARGETS:
        m = moments[target]
        if m.n == 0:
            rows += [(target, term, 0, None, None, None, None) for term in TERMS]
            continue
        fit = ols(m, PREDICTORS, target)
        dof = m.n - fit.rank
        est = [fit.intercept] + list(fit.coef)
        for i, term in enumerate(TERMS):
            e = _f(est[i])
            se = _f(math.sqrt(fit.cov[i, i])) if fit.cov is not None and e is not None and fit.cov[i, i] >= 0 else None
            t = _f(e / se) if e is not None and se else None
            p = _f(t_two_sided_p_value(t, dof)) if t is not None and dof > 0 else None
            rows.append((target, term, int(m.n), e, se, t, p))
    return spark.createDataFrame(rows, "target string, term string, n bigint, estimate double, "
                                       "std_error double, t_value double, p_value double")


def _forward(df: DataFrame):
    out = {}
    moments = all_target_moments(df)
    for target in TARGETS:
        m = moments[target]
        nothing = [(k, p, math.nan) for k, p in enumerate(PREDICTORS, 1)]
        out[target] = (m, forward_path(m, PREDICTORS, target) if m.n else nothing)
    return out


def forward_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = [(t, size, added, _f(rss), int(m.n))
            for t, (m, path) in _forward(model_rows(spark, tables_dir)).items() for size, added, rss in path]
    return spark.createDataFrame(rows, "target string, size int, added string, rss double, n bigint")


def subset_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = []
    for target, (m, path) in _forward(model_rows(spark, tables_dir)).items():
        n = m.n
        tss = float(m.scatter([target], [target])[0, 0]) if n else math.nan
        full = path[-1][2]
        s2 = full / (n - 9) if n > 9 else float("nan")
        stats = []
        for d, _, rss in path:
            r2 = 1 - rss / tss if tss > 0 else float("nan")
            adj = 1 - (rss / (n - d - 1)) / (tss / (n - 1)) if n - d - 1 > 0 and tss > 0 else float("nan")
            cp = rss / s2 + 2 * (d + 1) - n if s2 and s2 > 0 else float("nan")
            bic = n * math.log(rss / n) + (d + 1) * math.log(n) if rss > 0 else float("nan")
            stats.append((d, rss, r2, adj, cp, bic))
        adjs = np.array([s[3] for s in stats], dtype=float)
        ok = adjs[~np.isnan(adjs)]
        band = (ok.max() - 0.2 * np.std(ok, ddof=1)) if len(ok) > 1 else (ok.max() if len(ok) else np.nan)
        for d, rss, r2, adj, cp, bic in stats:
            rows.append((target, d, _f(rss), _f(r2), _f(adj), _f(cp), _f(bic),
                         bool(not math.isnan(adj) and adj >= band)))
    return spark.createDataFrame(rows, "target string, size int, rss double, r2 double, adj_r2 double, "
                                       "cp double, bic double, in_band boolean")


def penalized_coefficients(spark: SparkSession, tables_dir: str, lam: float = PENALTY) -> DataFrame:
    moments = all_target_moments(model_rows(spark, tables_dir))
    rows = []
    for target in TARGETS:
        m = moments[target]
        if m.n == 0:
            rows += [(target, penalty, term, None) for penalty in ("ridge", "lasso") for term in TERMS]
            continue
        for name, fit in (("ridge", ridge(m, PREDICTORS, target, lam)), ("lasso", lasso(m, PREDICTORS, target, lam))):
            rows.append((target, name, INTERCEPT, _f(fit.intercept)))
            rows += [(target, name, p, _f(b)) for p, b in zip(PREDICTORS, fit.coef)]
    return spark.createDataFrame(rows, "target string, penalty string, term string, estimate double")


def _components(spark: SparkSession, tables_dir: str, method, counts: dict) -> DataFrame:
    moments = all_target_moments(model_rows(spark, tables_dir))
    rows = []
    for target in TARGETS:
        m = moments[target]
        k = counts[target]
        if m.n == 0:
            rows += [(target, term, k, None) for term in TERMS]
            continue
        fit = method(m, PREDICTORS, target, k)
        rows.append((target, INTERCEPT, k, _f(fit.intercept)))
        rows += [(target, p, k, _f(b)) for p, b in zip(PREDICTORS, fit.coef)]
    return spark.createDataFrame(rows, "target string, term string, ncomp int, estimate double")


def pcr_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _components(spark, tables_dir, pcr, PCR_COMPONENTS)


def pls_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _components(spark, tables_dir, pls, PLS_COMPONENTS)
