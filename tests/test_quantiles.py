"""Exact quantiles equal NumPy's, whatever the values look like."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles

P = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def table(spark):
    dice = random.Random(4)
    nan, inf = float("nan"), float("inf")
    rows = [(dice.gauss(0, 1), dice.choice([1.0, 2.0]), dice.choice([1e-300, -1e300, 5.0, dice.random() * 1e-200]), 7.0,
             dice.choice([None, nan, inf, -inf, float(dice.randint(0, 30))]), None, dice.randint(-5, 10 ** 12)) for _ in range(30_000)]
    return spark.createDataFrame(rows, "normal double, two double, scales double, same double, gaps double, `no.thing` double, whole long").repartition(7).cache()


@pytest.mark.parametrize("small", [1, 20, 4096])
def test_equals_numpy(table, small):
    got = exact_quantiles(table, table.columns, P, small=small)
    for c, column in table.toPandas().items():
        x = column.astype(float)[np.isfinite(column.astype(float))]
        assert got[c] == (pytest.approx(list(np.quantile(x, P)), rel=1e-12) if len(x) else [None] * len(P)), c


@pytest.mark.parametrize("rows", [0, 1, 2, 5])
def test_few_rows(spark, rows):
    got = exact_quantiles(spark.range(rows).select(F.col("id").cast("double")), ["id"], P)["id"]
    assert got == (pytest.approx(list(np.quantile(np.arange(rows), P))) if rows else [None] * len(P))


def test_no_exact_percentile_in_describe(spark, data_root):
    from quarry.plans.homes import home_describe
    plan = home_describe(spark, f"{data_root}/sf0.01")._jdf.queryExecution().toString()
    assert "percentile" not in plan
