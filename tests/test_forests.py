"""Fully grown trees: every distinct value is a possible split, above and inside the groups of rows."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from quarry.models.trees import deep_tree, spread


@pytest.fixture(scope="module")
def rows(spark):
    """3,000 made-up rows whose label no coarser split than that between neighbours can tell apart."""
    draw = random.Random(5)
    values = [(Vectors.dense([float(i), float(draw.randrange(5)), 1.0]), float(1000 * (i > 900) + draw.randrange(100))) for i in range(3000)]
    return spread(spark.createDataFrame(values, ["features", "label"])).cache()


def test_a_tree_needs_rows(rows):
    with pytest.raises(ValueError):
        deep_tree().fit(rows.where("false"))
