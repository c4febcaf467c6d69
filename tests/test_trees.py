"""Boosted trees on rows whose leaves can be worked out by hand, the order of best-first splits, and linear tables of a target without data."""

import heapq
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.models.trees import boost, deep_tree, first_splits, forest, saved_nodes, spread, tree_expression
from quarry.plans import inequality


def test_leaf_weights_are_penalised(spark):
    # Labels average 4; the single split leaves residuals -3 (two rows) and 6 (one row).
    rows = [(Vectors.dense([x]), y, t) for x, y, t in [(0.0, 1.0, True), (0.0, 1.0, True), (1.0, 10.0, True), (1.0, 99.0, False)]]
    df = spark.createDataFrame(rows, ["features", "label", "train"])
    got = sorted((r.label, r.prediction) for r in boost(df, F.col("train"), trees=1, depth=1, rate=0.5).collect())
    low, high = 4 + 0.5 * -3 * 2 / 3, 4 + 0.5 * 6 * 1 / 2
    assert [p for _, p in got] == pytest.approx([low, low, high, high])


def test_forest_does_not_depend_on_input_partitions(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i % 17), float(i % 5)]), float(i)) for i in range(300)], ["features", "label"])
    fits = [forest(3).fit(spread(df.repartition(n))).toDebugString.split("\n", 1)[1] for n in (1, 5)]
    assert fits[0] == fits[1]


@pytest.mark.parametrize("job, rows", [(inequality.ols_multiple, 9), (inequality.forward_selection, 8), (inequality.subset_criteria, 8),
                                       (inequality.penalized_coefficients, 18), (inequality.pcr_fit, 9), (inequality.pls_fit, 9)])
def test_every_target_has_its_rows(spark, sf001, job, rows):
    counts = {r.target: r["count"] for r in job(spark, sf001).groupBy("target").count().collect()}
    assert counts == {"poverty": rows, "gini": rows, "income_share": rows}


def grown_best_first(nodes, splits):
    """The same order by a heap of open nodes, one split after the other."""
    by_id, order, open_nodes = {r["id"]: r for r in nodes}, [], []

    def add(i):
        if by_id[i]["left"] >= 0 and by_id[i]["worth"] > 0:
            heapq.heappush(open_nodes, (-by_id[i]["worth"], i))

    add(0)
    while open_nodes and len(order) < splits:
        order.append(heapq.heappop(open_nodes)[1])
        add(by_id[order[-1]]["left"])
        add(by_id[order[-1]]["right"])
    return order


def test_splits_come_in_best_first_order(spark):
    draw = random.Random(3)
    rows, leaves, n = {0: (-1, -1, 0.0)}, [0], 1
    while n < 401:  # worths tie often, and some splits are worth nothing
        node = leaves.pop(draw.randrange(max(0, len(leaves) - 3), len(leaves)))
        rows[node] = (n, n + 1, float(draw.choice([0, 1, 2, 2, 3, 5, 8, 8, 9]) if node else 4))
        rows[n], rows[n + 1] = (-1, -1, -1.0), (-1, -1, -1.0)
        leaves += [n, n + 1]
        n += 2
    nodes = spark.createDataFrame([(i, float(i), a, b, 0, 0.5, w) for i, (a, b, w) in rows.items()],
                                  "id int, prediction double, left int, right int, feature int, threshold double, worth double")
    for splits in (1, 10, 1000):
        order, kept = first_splits(nodes, splits)
        assert order == grown_best_first(nodes.collect(), splits)
        assert {0, *order, *(c for i in order for c in rows[i][:2])} == set(kept)


def test_a_tree_without_splits_predicts_its_mean(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0]), 2.0), (Vectors.dense([1.0]), 4.0)], ["features", "label"])
    order, nodes = first_splits(saved_nodes(deep_tree().fit(df), "single-leaf"), 5)
    assert order == [] and df.select(tree_expression(nodes, order, ["x"])).first()[0] == 3.0
