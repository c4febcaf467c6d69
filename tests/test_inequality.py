import math

import numpy as np
import pytest

from quarry.models.gram import gram, ols, sse
from quarry.models.linear import forward_path, lasso, pcr, pls, ridge
from quarry.plans import inequality
from quarry.plans.panel import PREDICTORS, TARGETS, model_rows


@pytest.fixture(scope="module")
def synthetic(spark):
    # Invented regression data with a planted linear signal and one aliased column.
    rng = np.random.default_rng(7)
    n = 200
    x = rng.normal(size=(n, 4))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.0, 0.5]) + rng.normal(scale=0.3, size=n)
    alias = x[:, 0] + x[:, 1]
    rows = [tuple(float(v) for v in list(x[i]) + [alias[i], y[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, y double")
    return df, x, y


def test_ols_matches_numpy_and_aliases(synthetic):
    df, x, y = synthetic
    m = gram(df, ["a", "b", "c", "d", "e", "y"])[None]
    fit = ols(m, ["a", "b", "c", "d", "e"], "y")
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([fit.intercept] + list(fit.coef[:4]), beta, atol=1e-8)
    assert math.isnan(fit.coef[4])
    resid = y - design @ beta
    assert math.isclose(fit.rss, float(resid @ resid), rel_tol=1e-8)
    assert math.isclose(sse(m, ["a", "b", "c", "d"], fit.intercept, fit.coef[:4], "y"), fit.rss, rel_tol=1e-6)


def test_component_methods_reach_least_squares(synthetic):
    df, x, y = synthetic
    cols = ["a", "b", "c", "d"]
    m = gram(df, cols + ["y"])[None]
    full = ols(m, cols, "y")
    for method in (pcr, pls):
        fit = method(m, cols, "y", 4)
        assert np.allclose(fit.coef, full.coef, atol=1e-8)
        assert math.isclose(fit.intercept, full.intercept, abs_tol=1e-8)


def test_penalties(synthetic):
    df, x, y = synthetic
    cols = ["a", "b", "c", "d"]
    m = gram(df, cols + ["y"])[None]
    big = lasso(m, cols, "y", 1e4)
    assert np.all(big.coef == 0)
    r = ridge(m, cols, "y", 0.1)
    # closed form on the population-standardised design
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / sd
    n = len(y)
    gamma = np.linalg.solve(z.T @ z / n + 0.1 * np.eye(4), z.T @ (y - y.mean()) / n)
    assert np.allclose(r.coef, gamma / sd, atol=1e-9)
    small = lasso(m, cols, "y", 1e-8)
    assert np.allclose(small.coef, ols(m, cols, "y").coef, atol=1e-5)


def test_forward_path_never_rises(synthetic):
    df, *_ = synthetic
    cols = ["a", "b", "c", "d"]
    m = gram(df, cols + ["y"])[None]
    path = forward_path(m, cols, "y")
    assert [p[1] for p in path][0] == "a"
    rss = [p[2] for p in path]
    assert all(b <= a + 1e-9 for a, b in zip(rss, rss[1:]))


def test_ols_multiple_against_numpy(spark, data_root):
    root = f"{data_root}/sf0.1"
    out = inequality.ols_multiple(spark, root).toPandas()
    pdf = model_rows(spark, root).toPandas()
    for t in TARGETS:
        sub = pdf[PREDICTORS + [t]].dropna()
        design = np.column_stack([np.ones(len(sub)), sub[PREDICTORS].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(design, sub[t].to_numpy(float), rcond=None)
        got = out[out.target == t].set_index("term").loc[["(intercept)"] + PREDICTORS, "estimate"].to_numpy()
        assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)
        assert (out[out.target == t].n == len(sub)).all()


def test_pcr_pls_with_all_components_equal_ols(spark, data_root):
    root = f"{data_root}/sf0.1"
    moments = inequality.all_target_moments(model_rows(spark, root))
    for t, m in moments.items():
        full = ols(m, PREDICTORS, t)
        if np.isnan(full.coef).any():
            continue
        for method in (pcr, pls):
            fit = method(m, PREDICTORS, t, 8)
            assert np.allclose(fit.coef, full.coef, rtol=1e-6, atol=1e-8)


def test_subset_criteria_shape(spark, data_root):
    out = inequality.subset_criteria(spark, f"{data_root}/sf0.1").collect()
    assert len(out) == 24
    for t in TARGETS:
        rows = [r for r in out if r.target == t]
        assert any(r.in_band for r in rows)


def test_a_constant_predictor_has_no_scatter(spark):
    from quarry.models.gram import gram
    rows = [(23.7, 7.7, float(i), float(i % 7)) for i in range(1000)]
    moments = gram(spark.createDataFrame(rows, "a double, b double, x double, y double"), ["a", "b", "x", "y"])[None]
    scatter = moments.scatter(["a", "b", "x"], ["a", "b", "x"])
    assert (scatter[:2] == 0).all() and (scatter[:, :2] == 0).all() and scatter[2, 2] > 0
