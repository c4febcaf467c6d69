"""Linear fits keep their digits whatever the scale and mean of the columns."""

import numpy as np
import pytest

from quarry.models.gram import gram, ols, sse
from quarry.models.linear import pcr


@pytest.fixture(scope="module")
def data(spark):
    dice = np.random.default_rng(5)
    far, near = 1e7 + dice.normal(size=400), dice.normal(size=400) * 1e-4
    y = 3 * far - 2e4 * near + dice.normal(size=400) * 0.1
    df = spark.createDataFrame(list(zip(far.tolist(), near.tolist(), [5.5] * 400, y.tolist(), [i % 4 for i in range(400)])),
                               "far double, near double, same double, y double, fold int").repartition(5)
    return df, far, near, y


def test_predictor_with_a_large_mean_gets_its_slope(data):
    df, far, near, y = data
    fit = ols(gram(df, ["far", "near", "same", "y"])[None], ["far", "near", "same"], "y")
    want = np.linalg.lstsq(np.column_stack([far - far.mean(), near - near.mean()]), y - y.mean())[0]
    assert fit.coef[:2] == pytest.approx(want, rel=1e-8) and np.isnan(fit.coef[2])
    assert fit.rss == pytest.approx(((y - y.mean() - np.column_stack([far - far.mean(), near - near.mean()]) @ want) ** 2).sum(), rel=1e-6)


def test_folds_add_and_subtract(data):
    df, far, near, y = data
    names = ["far", "near", "same", "y"]
    folds = gram(df, names, "fold")
    rest = sum((folds[k] for k in (1, 2, 3)), folds[0]) - folds[0]
    keep = np.arange(400) % 4 != 0
    assert rest.n == 300 and rest.means[:2] == pytest.approx([far[keep].mean(), near[keep].mean()])
    assert rest.scatter(["far"], ["y"])[0, 0] == pytest.approx(((far - far[keep].mean()) * (y - y[keep].mean()))[keep].sum(), rel=1e-7)
    assert not rest.varies[2]
    fit = ols(rest, ["far"], "y")
    assert sse(rest, ["far"], fit.intercept, fit.coef, "y") == pytest.approx(fit.rss, rel=1e-6)


def test_components_of_a_constant_predictor(data):
    fit = pcr(gram(data[0], ["far", "near", "same", "y"])[None], ["far", "near", "same"], "y", 3)
    assert fit.coef[0] == pytest.approx(3, rel=0.01) and fit.coef[2] == 0
