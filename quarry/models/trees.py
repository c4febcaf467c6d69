"""Trees and forests, plus best-first leaf limits read from a fitted tree.

Forests and single trees are fully grown by ``models.forests``, which has no leaf limit.  A
tree grown best-first to L leaves is the fully grown greedy tree pruned to L - 1
splits, because each node's best split does not depend on the order in which
nodes are expanded.  ``first_splits`` works out that order from the saved nodes
and takes only the first splits to the driver.  The pruned tree
scores as one nested CASE expression inside the JVM.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.forests import ForestModel, TreeLearner
from quarry.session import scratch_path, stored

FEATURES = "features"


def assemble(df: DataFrame, columns: Sequence[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def forest(num_trees: int, seed: int = 42, tried: int = 0, label: str = "label", classes: int = 0) -> TreeLearner:
    """A forest of fully grown trees, each on a bootstrap sample of the rows; ``tried`` features per split (0: all)."""
    return TreeLearner(num_trees, seed, tried, classes=classes, label=label)


def deep_tree(label: str = "label") -> TreeLearner:
    """One tree on all rows, grown until its leaves are pure or cannot be split."""
    return TreeLearner(bootstrap=False, bins=1024, label=label)


def mae(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return pred.agg(F.avg(F.abs(F.col(label) - F.col(prediction)))).first()[0]


@dataclass(frozen=True)
class Node:
    prediction: float
    left: int
    right: int
    feature: int
    threshold: float


def saved_nodes(model: ForestModel, name: str) -> DataFrame:
    """The nodes of a fitted single tree: ``id, prediction, left, right, feature, threshold, worth``.

    ``worth`` is the drop in squared error that the node's split brings over all its rows."""
    feature, threshold, left = model.tops[0]
    top = [(i, mean, left[i], left[i] + 1, f, threshold[i], gain) for _, i, f, gain, mean in model.gains]
    schema = "id long, prediction double, left long, right long, feature int, threshold double, worth double"

    def unpacked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                split, child = np.frombuffer(r.feature, np.int16), np.frombuffer(r.left, np.int32).astype(np.int64)
                # The first node of a group is an end of the top.
                ids = np.arange(split.size) + ((r.top + 1) << 32)
                ids[0] = r.top
                left = np.where(split >= 0, child + ((r.top + 1) << 32), -1)
                yield pd.DataFrame({"id": ids, "prediction": np.frombuffer(r.mean), "left": left, "right": np.where(split >= 0, left + 1, -1),
                                    "feature": split, "threshold": np.frombuffer(r.number), "worth": np.frombuffer(r.worth)})

    return stored(model.nodes.mapInPandas(unpacked, schema).union(model.nodes.sparkSession.createDataFrame(top, schema)), name)


def first_splits(nodes: DataFrame, splits: int) -> tuple[list[int], dict[int, Node]]:
    """Ids of the first ``splits`` nodes that best-first growth splits, in order, and these nodes with their children.

    Growth always splits the open node with the greatest worth, the one with the smaller id on a tie, so a
    node waits for the least worthy node on its path from the root.  Going down level by level, only nodes whose
    least worth is among the ``splits`` greatest so far are followed, and only these reach the driver."""
    found: dict[int, Node] = {}
    worth: dict[int, float] = {}
    least: dict[int, float] = {}
    front = {0: math.inf}
    while front:
        ids = nodes.sparkSession.createDataFrame([(i,) for i in front], "_id long")
        rows = nodes.join(F.broadcast(ids), F.col("id") == F.col("_id")).collect()
        for r in rows:
            found[r["id"]] = Node(r["prediction"], r["left"], r["right"], r["feature"], r["threshold"])
            worth[r["id"]] = r["worth"] if r["left"] >= 0 else 0.0
            least[r["id"]] = min(front[r["id"]], worth[r["id"]])
        enough = heapq.nlargest(splits, least.values())[-1] if len(least) >= splits else 0.0
        front = {child: least[r["id"]] for r in rows if least[r["id"]] > 0 and least[r["id"]] >= enough for child in (r["left"], r["right"])}
    order, waiting = [], [(-worth[0], 0)]
    while waiting and len(order) < splits and waiting[0][0] < 0:
        i = heapq.heappop(waiting)[1]
        order.append(i)
        for child in (found[i].left, found[i].right):
            # A node that was not followed down comes too late.
            if child in found:
                heapq.heappush(waiting, (-worth[child], child))
    return order, {i: found[i] for i in {0, *order, *(c for i in order for c in (found[i].left, found[i].right))}}


def tree_expression(nodes: Mapping[int, Node], kept: Collection[int], feature_cols: Sequence[str], root: int = 0) -> Column:
    """Prediction of the pruned tree as a nested CASE over the feature columns."""
    def build(i: int) -> Column:
        n = nodes[i]
        if i not in kept:
            return F.lit(float(n.prediction))
        x = F.col(feature_cols[n.feature]).cast("double")
        return F.when(x <= F.lit(float(n.threshold)), build(n.left)).otherwise(build(n.right))
    return build(root)


def spread(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Training input in partitions that depend on the rows alone.

    MLlib draws its samples per partition, so the same rows and seed give the same
    forest on a cluster of any size.  A small table still trains on several cores."""
    partitions = max(8, math.ceil(df.count() / rows_per_partition))
    return df.repartition(partitions, "label", FEATURES).sortWithinPartitions("label", F.xxhash64(FEATURES))


def boost(rows: DataFrame, train: Column, trees: int = 100, depth: int = 6, rate: float = 0.3,
          penalty: float = 1.0, stored_every: int = 5) -> DataFrame:
    """``rows`` (``label``, ``features``) with the ``prediction`` of squared-error boosting.

    Each tree is fitted to what the ones before it left over in the ``train`` rows.  A leaf of n
    rows adds ``rate`` times the sum of their residuals over n + ``penalty``: an L2 term on its weight.
    Only the at most 2 ** ``depth`` leaf sums of a tree reach the driver.  The predictions are
    written to the work folder every few trees, which keeps the lineage short."""
    start = rows.where(train).agg(F.avg("label")).first()[0]
    state = rows.withColumn("prediction", F.lit(start))
    learner = DecisionTreeRegressor(featuresCol=FEATURES, labelCol="_left", predictionCol="_mean", leafCol="_leaf",
                                    maxDepth=depth, maxBins=128, seed=1)
    for k in range(1, trees + 1):
        state = state.withColumn("_left", F.col("label") - F.col("prediction"))
        scored = learner.fit(state.where(train)).transform(state)
        leaves = scored.where(train).groupBy("_leaf").agg(F.sum("_left").alias("s"), F.count(F.lit(1)).alias("n")).collect()
        weights = F.create_map(*[F.lit(x) for r in leaves for x in (r["_leaf"], rate * r["s"] / (r["n"] + penalty))])
        state = scored.withColumn("prediction", F.col("prediction") + weights[F.col("_leaf")]).drop("_left", "_leaf", "_mean")
        if k % stored_every == 0 or k == trees:
            path = scratch_path(rows.sparkSession, "boosted-rows")
            state.write.parquet(path)
            state = rows.sparkSession.read.parquet(path)
    return state
