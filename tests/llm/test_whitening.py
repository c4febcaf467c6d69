"""Whitening equals the eigenvectors of the exact covariance matrix."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries, whitening

SCHEMA = "vec_id long, x array<long>"


def plain(rows):
    """n, sums, eigenvalues and eigenvectors of the distinct vectors, the covariance from exact fractions."""
    x = sorted(set(map(tuple, rows)))
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = [[v - Fraction(s, n) for v, s in zip(r, sums)] for r in x]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(len(sums))] for i in range(len(sums))])
    values, axes = np.linalg.eigh(covariance)
    return n, sums, values[::-1], axes[:, ::-1]


def compare(spark, rows, components=16):
    n, sums, values, axes = plain(rows)
    df = spark.createDataFrame(list(enumerate(rows)), SCHEMA).repartition(3)
    fitted, error = whitening.fit(df, "x")
    k = int((values > 1e-18 * values[0]).sum()) if values[0] > 0 else 0
    assert (fitted.n, fitted.sums, len(fitted.variances)) == (n, sums, k)
    assert np.allclose(fitted.variances, values[:k], rtol=1e-9)
    assert error < 1e-9
    got = {(r.vec_id, r.component): r for r in whitening.whiten(df, fitted, "vec_id", "x", components).collect()}
    assert len(got) == len(rows) * min(k, components)
    signs = np.sign((fitted.axes[:, :k] * axes[:, :k]).sum(axis=0))
    for i, row in enumerate(rows):
        for c in range(min(k, components)):
            want = sum((v - s / n) * a for v, s, a in zip(row, sums, axes[:, c])) / np.sqrt(values[c]) * signs[c]
            assert got[i, c + 1].whitened == pytest.approx(want, abs=1e-6)
            assert got[i, c + 1].deviation == sum((n * v - s) ** 2 for v, s in zip(row, sums))


def random_rows(count, scales, seed=0):
    dice = np.random.default_rng(seed)
    return (dice.normal(size=(count, len(scales))) * scales + 1_000_000).astype(int).tolist()


def test_equals_exact_covariance(spark):
    compare(spark, random_rows(300, [50, 40, 30, 20, 10, 5]))


def test_repeated_vectors_count_once(spark):
    rows = random_rows(50, [50, 20, 9])
    compare(spark, rows + [rows[0]] * 100)


def test_very_different_scales(spark):
    compare(spark, random_rows(200, [3_000_000, 2000, 3]))


def test_constant_and_dependent_positions_have_no_component(spark):
    rows = [[a, 7, b, a + b] for a, b, _ in random_rows(100, [50, 20, 1])]
    df = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    fitted, error = whitening.fit(df, "x")
    assert len(fitted.variances) == 2 and error < 1e-9
    _, _, values, _ = plain(rows)
    assert np.allclose(fitted.variances, values[:2], rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[1, 2]] * 3])
def test_nothing_varies(spark, rows):
    df = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    fitted, error = whitening.fit(df, "x")
    assert (len(fitted.variances), error) == (0, 0.0) and whitening.whiten(df, fitted, "vec_id", "x").collect() == []


def test_deviation_beyond_64_bits_is_null(spark):
    df = spark.createDataFrame([(0, [0]), (1, [2 ** 40]), (2, [1])], SCHEMA)
    fitted, _ = whitening.fit(df, "x")
    got = {r.vec_id: r.deviation for r in whitening.whiten(df, fitted, "vec_id", "x").collect()}
    assert got == {0: None, 1: None, 2: None}


def test_job_leaves_out_unusable_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [[a / 8, b / 8] for a in range(-3, 4) for b in (0, 1, 5)]
    rows = [*good, None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    df.withColumns({"component": F.lit("x"), "whitened": F.lit("y"), "x": F.lit(1)}).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert sorted(set(got["vec_id"])) == list(range(len(good))) and len(got) == 2 * len(good)
    assert set(got["n"]) == {len(good)} and got["identity_error"].max() < 1e-9
    assert got.groupby("component")["explained"].first().sum() == pytest.approx(1)
