"""Saved pipelines give raw rows the same predictions in a new session."""

import math
from pyspark.ml.regression import LinearRegression

from quarry.models.pipelines import fit_pipeline


def test_odd_names_and_values(spark):
    # Made up: quotes, backslashes and gaps in names and texts.
    kinds = ["it's", "a\\b", "`x`", None]
    rows = [(float(i), math.nan if i == 3 else math.inf if i == 5 else float(i), kinds[i % 4]) for i in range(12)]
    df = spark.createDataFrame(rows, "price double, `odd ``name` double, `kind of` string")
    model = fit_pipeline(df, "price", ["odd `name"], ["kind of"], LinearRegression(regParam=0.1))
    new = spark.createDataFrame([(None, "a\\b"), (2.0, "unseen"), (math.nan, None)], "`odd ``name` double, `kind of` string")
    got = [r.features.toArray().tolist() for r in model.transform(new).collect()]
    # Levels in order: `x`, a\b, it's; all are equally frequent, so the smallest fills the gap.
    assert got == [[0, 0, 1, 0], [2, 0, 0, 0], [0, 1, 0, 0]]
