"""Numbered levels, design matrices with factors and interactions, and the jobs built on them."""

import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quarry.operators.design import Design
from quarry.plans import homes, movies


def test_least_squares_with_factor_and_interaction(spark):
    dice = np.random.default_rng(3)
    t = pd.DataFrame({"x": dice.normal(100, 5, 300), "k": dice.choice(["b", "a", "é"], 300), "z": dice.normal(size=300)})
    t["y"] = 2 * t.x + (t.k == "b") * (5 + t.x) - (t.k == "é") * 3 + dice.normal(size=300)
    df = spark.createDataFrame(t)
    design = Design.fit(df, ["x", "k", "k:x"])
    assert list(design.columns) == ["x", "k=b", "k=é", "k=b:x", "k=é:x"]
    want = np.column_stack([t.x, t.k == "b", t.k == "é", (t.k == "b") * t.x, (t.k == "é") * t.x]).astype(float)
    vectors = [r.features.toArray() for r in design.assemble(df.orderBy("z")).orderBy("z").select("features").collect()]
    assert np.allclose(vectors, want[np.argsort(t.z)])
    from quarry.models.gram import ols
    fit = ols(design.moments(df, "y"), list(design.columns), "y")
    assert [fit.intercept, *fit.coef] == pytest.approx(np.linalg.lstsq(np.column_stack([np.ones(300), want]), t.y)[0], rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_drivers_equal_numpy(spark, data_root, folder):
    got = homes.home_price_drivers(spark, f"{data_root}/{folder}").toPandas()
    t = pd.read_parquet(f"{data_root}/{folder}/homes.parquet")
    t = t[np.isfinite(t.sale_price.astype(float))]
    columns = {"(intercept)": np.ones(len(t))} | {c: t[c] for c in homes.PRICE_TERMS[:8]}
    for c in ("house_style", "neighborhood"):
        columns |= {f"{c}={v}": t[c] == v for v in sorted(t[c].unique())[1:]}
    columns |= {f"neighborhood={v}:first_flr_sf": (t.neighborhood == v) * t.first_flr_sf for v in sorted(t.neighborhood.unique())[1:]}
    assert list(got.term) == list(columns)
    kept = got.estimate.notna().to_numpy()
    x = np.column_stack(list(columns.values())).astype(float)[:, kept]
    scale = np.linalg.norm(x, axis=0)
    assert np.linalg.matrix_rank(np.column_stack([*columns.values()]).astype(float) / np.linalg.norm(np.column_stack([*columns.values()]).astype(float), axis=0)) == kept.sum()
    beta = np.linalg.lstsq(x / scale, t.sale_price, rcond=None)[0] / scale
    assert got.estimate[kept].to_numpy() == pytest.approx(beta, rel=1e-5)
    left = t.sale_price - x @ beta
    errors = np.sqrt(np.diag(np.linalg.inv((x / scale).T @ (x / scale))) * (left @ left) / (len(t) - kept.sum())) / scale
    assert got.std_error[kept].to_numpy() == pytest.approx(errors, rel=1e-5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_vocabulary(spark, data_root, folder):
    t = pd.read_parquet(f"{data_root}/{folder}/movie_tags.parquet").dropna().drop_duplicates()
    plain = lambda s: unicodedata.normalize("NFC", "".join(c for c in unicodedata.normalize("NFD", s.strip().lower()) if unicodedata.category(c) != "Mn"))
    groups = {}
    for tag, n in Counter(t.tag).items():
        groups.setdefault(plain(tag), {})[tag] = n
    groups.pop("", None)
    want = [(i, p, min(groups[p], key=lambda s: (-groups[p][s], s)), sorted(groups[p]), sum(groups[p].values())) for i, p in enumerate(sorted(groups), 1)]
    assert [tuple(r) for r in movies.tag_vocabulary(spark, f"{data_root}/{folder}").orderBy("code").collect()] == want
