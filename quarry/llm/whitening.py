"""Whitening of vectors: components without correlation, each with variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

#: A direction with less than this share of the largest spread counts as constant.
FLAT = 1e-10
#: Triangular factors after which the columns are orthogonal to the last digits.
PASSES = 3
LONG = 2 ** 63


def steps(vector: Column, per_unit: int = 64, offset: int = 1_000_000) -> Column:
    """A vector of numbers as whole steps of 1 / ``per_unit``, moved up by ``offset``.

    Sums of whole numbers don't depend on the order of the rows, so results repeat exactly."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit) + offset)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there and has finite entries only.

    Where lengths differ, the most common length stays, the greatest of equally common ones."""
    x = F.col(f"`{column}`")
    bad = F.exists(x, lambda e: e.isNull() | F.isnan(e.cast("double")) | (F.abs(e.cast("double")) == float("inf")))
    whole = vectors.where(x.isNotNull() & (F.size(x) > 0) & ~bad)
    common = whole.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(x) == (common["size"] if common else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass
class Whitening:
    """The fitted components: ``axes`` has a column for each, the largest variance first."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean.  The whole part goes first, as integers, so that no digit is lost."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray, components: int) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))[:, :components]

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per row the sum of (n * x - sum)^2, exact; null where it doesn't fit a 64-bit integer."""
        largest = self.n * float(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest < LONG / 4 and len(self.sums) * self.n ** 2 * float(np.abs(self.centred(x)).max(initial=0) + 1) ** 2 < LONG / 4 else object
        squares = (x.astype(kind) * self.n - np.array(self.sums, kind)) ** 2
        return [s if s < LONG else None for s in squares.sum(axis=1).tolist()]


def products(rows: DataFrame, column: str, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The products of all pairs of columns of the changed rows, summed over all rows.

    Each task adds up its own rows, and a grouped sum adds the tasks, so the driver gets one small
    matrix, whose size follows from the length of the vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in filter(len, batches):
            changed = change(matrix(batch.column(0)))
            total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    result = np.zeros(size * size)
    for cell, value in rows.select(F.col(f"`{column}`")).mapInArrow(add_up, "cell int, value double").groupBy("cell").sum("value").collect():
        result[cell] = value
    return result.reshape(size, size)


def column_sums(rows: DataFrame, column: str) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of every position."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in filter(len, batches):
            x = matrix(batch.column(0))
            # Half the digits at a time: their sums fit 64 bits in every batch.
            n, total = n + len(x), total + (x >> 32).sum(axis=0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([str(v) for v in (n, *total)])], names=["at", "value"])

    found = (rows.select(F.col(f"`{column}`")).mapInArrow(add_up, "at int, value string")
             .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at").collect())
    n, *sums = [int(r["value"]) for r in found] or [0]
    return n, sums


def fit(vectors: DataFrame, column: str, components: int = 16) -> tuple[Whitening, float]:
    """The components of the distinct vectors in an ``array<long>`` column, all of one length.

    The method is shifted CholeskyQR.  Each pass sums the products of the centred rows and takes the
    Cholesky factor of this matrix; a small shift on the diagonal makes sure that there is one.  The
    next pass solves the rows for the factors so far, which leaves their columns more nearly
    orthogonal.  The composed factors R then have the singular values and right singular vectors of
    the centred rows, with the digits that a covariance matrix loses by squaring.

    Also returns the largest difference between the covariance of the whitened vectors and the
    identity, measured in another pass over the first ``components``.  Directions in which the vectors
    do not vary have no component, so a single vector, or none, has no components at all."""
    distinct = stored(vectors.select(F.col(f"`{column}`").alias("x")).distinct(), "whitening-vectors")
    n, sums = column_sums(distinct, "x")
    size = len(sums)
    fitted = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    if n < 2:
        return fitted, 0.0

    factors: list[np.ndarray] = []

    def solved(x: np.ndarray) -> np.ndarray:
        q = fitted.centred(x).T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q.T

    composed = np.eye(size)
    for _ in range(PASSES):
        gram = products(distinct, "x", solved, size)
        largest = np.linalg.eigvalsh(gram)[-1]
        shift = 11 * size * (size + 1) * np.finfo(float).eps * largest
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        composed = factors[-1] @ composed
    # Where the vectors do not vary, the columns never become orthonormal; their last products tell.
    values, turns = np.linalg.eigh(products(distinct, "x", solved, size))
    _, spread, axes = np.linalg.svd((turns * np.sqrt(np.maximum(values, 0))) @ turns.T @ composed)
    varied = spread > FLAT * spread[0]
    fitted.axes, fitted.variances = axes[varied].T, spread[varied] ** 2 / n
    fitted.explained = fitted.variances / fitted.variances.sum()
    k = min(components, len(fitted.variances))
    covariance = products(distinct, "x", lambda x: fitted.whitened(x, k), k) / n
    return fitted, float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str, column: str, components: int = 16) -> DataFrame:
    """One row per vector and component: ``id, component`` (from 1), ``deviation`` and ``whitened``.

    Repeated rows give repeated results; without components there are no rows."""
    k = min(components, len(fitted.variances))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = matrix(batch.column(1))
            at = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(fitted.deviations(x), pa.int64()).take(pa.array(at)), pa.array(fitted.whitened(x, k).ravel())],
                names=[id_col, "component", "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(f"`{id_col}`"), F.col(f"`{column}`")).mapInArrow(
        project, f"`{id_col}` {kind}, component int, deviation long, whitened double")
