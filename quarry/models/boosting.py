"""Boosted regression stumps for many (target, learning rate) models at once.

Predictors are cut at training quantiles, so a stump model is a sum of one weight
per (predictor, bin) cell.  Everything that boosting needs to know about the rows is
then how often two cells occur together and what the targets add up to in each cell.
Spark gathers these sums once, for ``GROUPS`` random groups of training rows and for
the test rows.  They are bounded by the number of cells, whatever the number of rows, and
all iterations of all models run on them in NumPy.  Each tree sees a random half of the
groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_from_key
from quarry.operators.quantiles import exact_quantiles

#: Random groups of training rows; a tree's sample is a set of whole groups.
GROUPS = 32


@dataclass
class BoostResult:
    models: list[tuple[str, float]]
    train_mse: np.ndarray
    test_mse: np.ndarray
    n_train: dict
    n_test: dict
    test_var: dict
    influence: np.ndarray          # models x features, squared-error reduction


def _bin_index(x: Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds strictly below x: bin b holds thresholds[b-1] < x <= thresholds[b]."""
    if not thresholds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    return F.size(F.filter(arr, lambda t: t < x)).cast("int")


@dataclass
class CellSums:
    """Sums of one group of rows: ``pairs[c, d]`` rows lie in both cells; per target, the centred
    values add up to ``sums[c]`` in a cell and their squares to ``squares``."""
    n: int
    pairs: np.ndarray
    sums: np.ndarray
    squares: np.ndarray


def cell_sums(data: DataFrame, key: str, features: Sequence[str], targets: Sequence[str], thresholds: dict,
              init: np.ndarray, n_bins: int, seed: int) -> list[CellSums]:
    """The sums of the ``GROUPS`` training groups, then those of the test rows."""
    cells = F.array(*[_bin_index(F.col(f).cast("double"), thresholds[f]) + i * n_bins for i, f in enumerate(features)])
    group = F.when(F.col("fold") > 0, F.floor(uniform_from_key(key, seed, ":bag") * GROUPS)).otherwise(GROUPS).cast("int")
    centred = [(F.col(t).cast("double") - float(init[i])).alias(f"_y{i}") for i, t in enumerate(targets)]
    rows = data.select(group.alias("_g"), cells.alias("_cells"), *centred)
    size, ys = len(features) * n_bins, range(len(targets))
    out = [CellSums(0, np.zeros((size, size)), np.zeros((size, len(targets))), np.zeros(len(targets))) for _ in range(GROUPS + 1)]
    for r in rows.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f"_y{i}") ** 2).alias(f"q{i}") for i in ys]).collect():
        out[r["_g"]].n, out[r["_g"]].squares = r["n"], np.array([r[f"q{i}"] for i in ys])
    one = rows.select("_g", "_cells", *[f"_y{i}" for i in ys], F.explode("_cells").alias("_c"))
    for r in one.groupBy("_g", "_c").agg(*[F.sum(f"_y{i}").alias(f"s{i}") for i in ys]).collect():
        out[r["_g"]].sums[r["_c"]] = [r[f"s{i}"] for i in ys]
    # At most (GROUPS + 1) * cells ** 2 counts, however many rows there are.
    pairs = one.select("_g", "_c", F.explode("_cells").alias("_d")).groupBy("_g", "_c", "_d").agg(F.count(F.lit(1)).alias("n")).toPandas()
    for g, part in pairs.groupby("_g"):
        out[g].pairs[part["_c"], part["_d"]] = part["n"]
    return out


def samples(n_trees: int, seed: int, bag: float) -> np.ndarray:
    """The groups that each tree is fitted on, one row per tree."""
    rng = np.random.default_rng(seed)
    return np.array([rng.permutation(GROUPS)[:max(1, round(bag * GROUPS))] for _ in range(n_trees)])


def boost_stumps(data: DataFrame, key: str, features: Sequence[str], targets: Sequence[str],
                 rates: Sequence[float], n_trees: int, seed: int = 1, bag: float = 0.5,
                 min_leaf: int = 10, n_bins: int = 32) -> BoostResult:
    """``data`` holds rows with a ``fold`` column (0 = test, otherwise training)."""
    feats, tgts = list(features), list(targets)
    models = [(t, float(r)) for t in tgts for r in rates]
    of_target = np.array([tgts.index(t) for t, _ in models])
    rate, which = np.array([r for _, r in models]), np.arange(len(models))
    probs = [i / n_bins for i in range(1, n_bins)]
    train = data.where(F.col("fold") > 0)
    cuts = exact_quantiles(train, feats, probs)
    row = train.agg(*[F.avg(F.col(t).cast("double")).alias(f"_m_{t}") for t in tgts]).first()
    init = np.array([row[f"_m_{t}"] or 0.0 for t in tgts])
    groups = cell_sums(data, key, feats, tgts, {f: sorted(set(cuts[f]) - {None}) for f in feats}, init, n_bins, seed)
    weights = np.zeros((len(feats) * n_bins, len(models)))
    influence = np.zeros((len(models), len(feats)))
    shape = (len(feats), n_bins, len(models))
    for chosen in samples(n_trees, seed, bag):
        together = sum(groups[g].pairs for g in chosen)
        residuals = (sum(groups[g].sums for g in chosen)[:, of_target] - together @ weights).reshape(shape)
        left_n = np.cumsum(np.diag(together).reshape(shape[:2]), axis=1)
        left = np.cumsum(residuals, axis=1)
        total_n, total = left_n[0, -1], left[0, -1]
        right_n = total_n - left_n
        allowed = (left_n >= min_leaf) & (right_n >= min_leaf)
        if not allowed.any():
            continue
        below, above = left / np.maximum(left_n, 1)[:, :, None], (total - left) / np.maximum(right_n, 1)[:, :, None]
        gain = np.where(allowed[:, :, None], left * below + (total - left) * above - total ** 2 / total_n, -np.inf)
        feature, cut = np.unravel_index(gain.reshape(-1, len(models)).argmax(axis=0), shape[:2])
        influence[which, feature] += gain[feature, cut, which]
        under = np.arange(n_bins)[:, None] <= cut
        step = rate * np.where(under, below[feature, cut, which], above[feature, cut, which])
        weights[feature * n_bins + np.arange(n_bins)[:, None], which] += step

    def error(parts: Sequence[CellSums]) -> tuple[int, np.ndarray]:
        n = sum(p.n for p in parts)
        squares = sum(p.squares for p in parts)[of_target] - 2 * (sum(p.sums for p in parts)[:, of_target] * weights).sum(axis=0)
        squares = squares + (weights * (sum(p.pairs for p in parts) @ weights)).sum(axis=0)
        return n, np.maximum(squares, 0.0) / n if n else np.full(len(models), np.nan)

    n_train, train_mse = error(groups[:GROUPS])
    n_test, test_mse = error(groups[GROUPS:])
    spread = data.where(F.col("fold") == 0).agg(*[F.var_pop(F.col(t).cast("double")).alias(t) for t in tgts]).first()
    return BoostResult(models, train_mse, test_mse, {t: n_train for t in tgts}, {t: n_test for t in tgts}, {t: spread[t] for t in tgts}, influence)
