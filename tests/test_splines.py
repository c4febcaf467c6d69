"""Smooth terms have the wanted degrees of freedom and follow curves that a line cannot."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.models.splines import Spline, fit_additive, grouped_moments, quantile_knots, smoothing
from quarry.plans import study


def test_basis_is_a_natural_cubic_spline():
    spline = Spline([2.0, 3.0, 5.0, 9.0, 10.0])
    x = np.linspace(0, 12, 1201)
    second = np.diff(spline.basis(x), 2, axis=0) / 0.01 ** 2
    outside = (x[1:-1] < 1.99) | (x[1:-1] > 10.01)
    assert np.abs(second[outside]).max() < 1e-6  # straight beyond the outer knots
    between = np.diff(second, 2, axis=0)[[i for i in range(len(x) - 4) if min(abs(x[i + 2] - k) for k in (2, 3, 5, 9, 10)) > 0.03]]
    assert np.abs(between).max() < 1e-5  # cubic between the knots
    # The penalty is the integral of the squared second derivative in units of the whole width.
    bend = second[:, 1:].T @ second[:, 1:] * 0.01 * 8 ** 3
    assert bend == pytest.approx(spline.penalty[1:, 1:], abs=0.01 * np.abs(spline.penalty).max())


@pytest.mark.parametrize("freedom", [2.0, 3.0, 5.5])
@pytest.mark.parametrize("tied", [False, True])
def test_degrees_of_freedom(spark, freedom, tied):
    dice = np.random.default_rng(1)
    x = np.where(dice.random(600) < 0.7, 0.0, dice.integers(0, 40, 600)) if tied else dice.lognormal(size=600)
    df = spark.createDataFrame([(float(v), float(np.sin(v)), 1) for v in x], "x double, y double, part int")
    knots = quantile_knots(df, ["x"], 10)["x"]
    assert len(set(knots)) == 10
    spline = Spline(knots)
    train = grouped_moments(df, ["x", "y"], "part", lambda v: np.column_stack([spline.basis(v[:, 0]), v[:, 1]]), [f"x{i}" for i in range(spline.size)] + ["y"])[1]
    fit = fit_additive(train, "y", [spline], [freedom])
    assert fit.freedom == [pytest.approx(freedom, abs=1e-5)]
    # The smoother matrix itself, from the rows, has this trace, the constant aside.
    b = spline.basis(x) - spline.basis(x).mean(axis=0)
    weight = smoothing(b.T @ b, spline.penalty, freedom)
    assert np.trace(b @ np.linalg.solve(b.T @ b + weight * spline.penalty, b.T)) == pytest.approx(freedom, abs=1e-4)


def study_table(spark, curve):
    """Made-up study rows whose target depends on two predictors."""
    dice = np.random.default_rng(2)
    x = dice.normal(size=(900, len(study.PREDICTORS)))
    a, b = (study.PREDICTORS.index(p) for p in ("pop_growth", "log_gdp_pc"))
    y = curve(x[:, a]) + x[:, b] + dice.normal(size=900) * 0.1
    rows = [(*map(float, r), float(v), i % 11) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ", ".join(f"{p} double" for p in study.PREDICTORS) + ", poverty double, fold int")


def test_beats_a_line_on_a_curved_target_and_equals_it_on_a_straight_one(spark):
    terms = [("pop_growth", 3), ("log_gdp_pc", 3)]
    lines = [("pop_growth", 1), ("log_gdp_pc", 1)]
    curved, straight = study_table(spark, lambda x: x ** 2), study_table(spark, lambda x: 2 * x)
    n_train, n_test, (mse, r2) = study.additive_scores(curved, "poverty", terms)
    assert (n_train, n_test) == (818, 82) and r2 > 0.6
    assert mse < 0.4 * study.additive_scores(curved, "poverty", lines)[2][0]
    assert study.additive_scores(straight, "poverty", terms)[2][0] == pytest.approx(0.01, rel=0.4)


def test_knots_of_many_columns_take_no_more_jobs(spark):
    df = spark.range(3000).select(*[(F.col("id") * F.col("id") % (97 + i)).cast("double").alias(f"c{i}") for i in range(8)])

    def jobs(columns):
        spark.sparkContext.setJobGroup(f"knots of {len(columns)}", "")
        knots = quantile_knots(df, columns, 5)
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"knots of {len(columns)}")), knots

    one, knots_of_one = jobs(["c3"])
    all_columns, knots = jobs(df.columns)
    assert knots["c3"] == knots_of_one["c3"] == np.quantile([r[0] for r in df.select("c3").distinct().collect()], np.linspace(0, 1, 5)).tolist()
    assert all_columns <= one + 2
