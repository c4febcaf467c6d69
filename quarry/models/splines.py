"""Smooth curves with a chosen number of degrees of freedom, fitted from cross-products.

A smooth term is a natural cubic spline with a penalty on its curvature.  The rows enter the
fit only through the cross-products of its basis columns, which every task adds up for its own
rows.  The penalty is then searched until the trace of the smoother, its effective degrees of
freedom, has the wanted value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models.gram import Moments, no_moments
from quarry.operators.quantiles import exact_quantiles
from quarry.session import stored


class Spline:
    """The natural cubic splines over given knots, without the constant.

    The basis is a straight line and, for every inner knot, the curve that bends at this knot only.
    All columns lie near [0, 1], whatever the unit of x.  With fewer than three knots it is a line."""

    def __init__(self, knots: Sequence[float]):
        places = np.unique(np.asarray(knots, float))
        self.start = places[0] if len(places) else 0.0
        self.width = places[-1] - places[0] if len(places) > 1 else 1.0
        self.knots = t = (places - self.start) / self.width
        steps, inner = np.diff(t), max(0, len(t) - 2)
        # Of a spline, the change of slope between neighbouring values equals the bends times this matrix.
        self.curvature = np.zeros((inner, inner))
        slopes = np.zeros((inner, len(t)))
        for i in range(inner):
            self.curvature[i, i] = (steps[i] + steps[i + 1]) / 3
            if i + 1 < inner:
                self.curvature[i, i + 1] = self.curvature[i + 1, i] = steps[i + 1] / 6
            slopes[i, i:i + 3] = 1 / steps[i], -1 / steps[i] - 1 / steps[i + 1], 1 / steps[i + 1]
        self.bends = np.zeros((len(t), inner))
        self.values = np.zeros((len(t), inner))
        if inner:
            self.bends[1:-1] = np.eye(inner)
            self.values[1:-1] = np.linalg.solve(slopes[:, 1:-1], self.curvature)

    @property
    def size(self) -> int:
        return 1 + len(self.curvature)

    @property
    def penalty(self) -> np.ndarray:
        """The integral of the squared second derivative, as a form of the coefficients."""
        out = np.zeros((self.size, self.size))
        out[1:, 1:] = self.curvature
        return out

    def basis(self, x: np.ndarray) -> np.ndarray:
        """One row per value.  Beyond the outer knots, all curves go on as straight lines."""
        t = (np.asarray(x, float) - self.start) / self.width
        if self.size == 1:
            return t[:, None]
        inside = np.clip(t, 0, 1)
        at = np.clip(np.searchsorted(self.knots, inside, "right") - 1, 0, len(self.knots) - 2)
        step = np.diff(self.knots)[at][:, None]
        right = (inside[:, None] - self.knots[at][:, None]) / step
        left = 1 - right
        low, high = self.bends[at], self.bends[at + 1]
        curves = left * self.values[at] + right * self.values[at + 1] + ((left ** 3 - left) * low + (right ** 3 - right) * high) * step ** 2 / 6
        slope = (self.values[at + 1] - self.values[at]) / step + ((1 - 3 * left ** 2) * low + (3 * right ** 2 - 1) * high) * step / 6
        return np.column_stack([t, curves + slope * (t - inside)[:, None]])


def quantile_knots(df: DataFrame, columns: Sequence[str], count: int) -> dict[str, list[float]]:
    """``count`` knots per column at even shares of its distinct values.

    Taking each value once keeps the knots apart where many rows share one value.  The table is read
    once, and the distinct values of all columns are stored side by side for the search."""
    if not columns:
        return {}
    x = [f"_x{i}" for i in range(len(columns))]

    def side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            of, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            parts = [value[of == i] for i in range(len(x))]
            longest = max(map(len, parts))
            yield pa.RecordBatch.from_arrays([pa.array(np.pad(p, (0, longest - len(p)), constant_values=np.nan)) for p in parts], names=x)

    cells = F.array(*[F.struct(F.lit(i).alias("of"), F.col(f"`{c}`").cast("double").alias("value")) for i, c in enumerate(columns)])
    once = df.select(F.explode(cells).alias("c")).select("c.*").where("value is not null").distinct()
    values = stored(once.mapInArrow(side_by_side, ", ".join(f"{name} double" for name in x)), "distinct-values")
    found = exact_quantiles(values, x, np.linspace(0, 1, count).tolist())
    return {c: [k for k in found[name] if k is not None] for c, name in zip(columns, x)}


def smoothing(products: np.ndarray, penalty: np.ndarray, freedom: float) -> float:
    """The weight of the penalty at which a smoother has ``freedom`` effective degrees of freedom."""
    def trace(weight: float) -> float:
        return float(np.trace(np.linalg.lstsq(products + weight * penalty, products, rcond=1e-13)[0]))

    unit = max(float(np.trace(products)), 1e-300) / max(float(np.trace(penalty)), 1e-300)
    low, high = 1e-12, 1e12
    if trace(low * unit) <= freedom:
        return 0.0
    for _ in range(200):
        middle = np.sqrt(low * high)
        low, high = (middle, high) if trace(middle * unit) > freedom else (low, middle)
        if high / low < 1 + 1e-10:
            break
    return float(np.sqrt(low * high) * unit)


def grouped_moments(rows: DataFrame, columns: Sequence[str], group: str, change: Callable[[np.ndarray], np.ndarray], names: Sequence[str]) -> dict[int, Moments]:
    """Moments of the columns that ``change`` makes of the given ones, per value of the integer ``group``."""
    read = rows.select(F.col(group).alias("_group"), *columns).na.drop().withColumn("_weights", F.array(F.lit(1.0)))
    return {g: m for (g, _), m in weighted_moments(read, columns, "_group", "_weights", change, names).items()}


def weighted_moments(rows: DataFrame, columns: Sequence[str], group: str, weights: str, change: Callable[[np.ndarray], np.ndarray],
                     names: Sequence[str]) -> dict[tuple[int, int], Moments]:
    """The same for several weightings of the rows at once, under (group, place in the array ``weights``).

    Each task adds up its own rows, so what is shuffled and collected depends on the number of
    groups, weightings and columns only.  The changed columns should lie near 0, and none may be null."""
    size = len(names) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in filter(len, batches):
            x = np.column_stack([np.ones(len(batch)), change(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]))])
            groups, weight = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            for g in np.unique(groups).tolist():
                part, of = x[groups == g], weight[groups == g]
                for k in range(of.shape[1]):
                    sums[g, k] = sums.get((g, k), 0) + (part * of[:, k:k + 1]).T @ part
        for (g, k), total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, g), pa.int32()), pa.array(np.full(size * size, k), pa.int32()),
                                              pa.array(np.arange(size * size), pa.int32()), pa.array(total.ravel())], names=["group", "k", "cell", "value"])

    read = rows.select(F.col(group).cast("int"), weights, *[F.col(c).cast("double") for c in columns])
    products: dict[tuple[int, int], np.ndarray] = {}
    for g, k, cell, value in read.mapInArrow(add_up, "group int, k int, cell int, value double").groupBy("group", "k", "cell").sum("value").collect():
        products.setdefault((g, k), np.zeros(size * size))[cell] = value
    out = {}
    for key, flat in products.items():
        total = flat.reshape(size, size)
        if total[0, 0] > 0:
            n, means = total[0, 0], total[0, 1:] / total[0, 0]
            out[key] = Moments(list(names), float(n), means, total[1:, 1:] - n * np.outer(means, means), 1e-12 * np.diag(total)[1:])
    return out


@dataclass
class AdditiveFit:
    """y = intercept + the sum of one smooth curve per term."""
    intercept: float
    coef: np.ndarray
    freedom: list[float]


def fit_additive(train: Moments, target: str, splines: Sequence[Spline], freedom: Sequence[float]) -> AdditiveFit:
    """Penalised least squares for all terms together.

    Each term's penalty gives its curve the wanted degrees of freedom when fitted alone; a term
    with too few distinct values for that stays unpenalised."""
    names = [n for n in train.names if n != target]
    products, against = train.scatter(names, names), train.scatter(names, [target])[:, 0]
    penalty, used, at = np.zeros_like(products), [], 0
    for spline, wanted in zip(splines, freedom):
        own = slice(at, at + spline.size)
        weight = smoothing(products[own, own], spline.penalty, wanted)
        penalty[own, own] = weight * spline.penalty
        used.append(float(np.trace(np.linalg.lstsq(products[own, own] + penalty[own, own], products[own, own], rcond=1e-13)[0])))
        at += spline.size
    coef = np.linalg.lstsq(products + penalty, against, rcond=1e-13)[0]
    return AdditiveFit(float(train.mean([target])[0] - train.mean(names) @ coef), coef, used)


def fit_transforms(m: Moments, of_target: Sequence[str], of_predictors: Sequence[str]) -> tuple[float, np.ndarray]:
    """Curves of the predictors that together follow a curve of the target as closely as possible.

    Alternating least squares: the predictors' curves are fitted to the target's, then the target's to
    theirs, until both stay as they are.  Returns the intercept and the predictors' coefficients; what
    they predict has variance 1 for a perfect fit and less otherwise."""
    xx, yy = m.scatter(of_predictors, of_predictors) / m.n, m.scatter(of_target, of_target) / m.n
    xy = m.scatter(of_predictors, of_target) / m.n
    # Bootstrap samples of few rows may leave columns that are combinations of others.
    xx = xx + 1e-8 * max(float(np.trace(xx)) / len(xx), 1e-12) * np.eye(len(xx))
    yy = yy + 1e-8 * max(float(np.trace(yy)) / len(yy), 1e-12) * np.eye(len(yy))
    curve = np.eye(len(yy))[0]  # the target itself
    for _ in range(100):
        curve = curve / np.sqrt(curve @ yy @ curve)
        coef = np.linalg.solve(xx, xy @ curve)
        changed = np.linalg.solve(yy, xy.T @ coef)
        if not changed @ yy @ changed > 1e-20:
            break
        changed = changed / np.sqrt(changed @ yy @ changed)
        if np.abs(changed - curve).max() < 1e-9:
            break
        curve = changed
    return float(-m.mean(of_predictors) @ coef), coef
