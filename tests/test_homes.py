import math

import pytest

from quarry.plans import homes
from tests.oracle import assert_same

CASES = [
    (homes.home_null_profile, homes.HOME_NULL_PROFILE_SQL),
    (homes.home_drop_null_columns, homes.HOME_DROP_NULL_COLUMNS_SQL),
    (homes.home_impute_mean, homes.HOME_IMPUTE_MEAN_SQL),
    (homes.home_describe, homes.HOME_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_describe_approx_within_rank(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = homes.home_describe(spark, root).toPandas().set_index("column")
    approx = homes.home_describe_approx(spark, root).toPandas().set_index("column")
    pdf = spark.read.parquet(f"{root}/homes.parquet").toPandas()
    pdf = pdf[pdf.sale_price.notna()]
    for c in exact.index:
        for s in ["count", "mean", "min", "max"]:
            assert math.isclose(exact.loc[c, s], approx.loc[c, s], rel_tol=1e-9)
        xs = sorted(v for v in pdf[c].astype(float) if not (math.isnan(v) or math.isinf(v)))
        n = len(xs)
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == approx.loc[c, col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1


def test_split_exact_and_stable(spark, data_root):
    root = f"{data_root}/sf0.01"
    df = spark.read.parquet(f"{root}/homes.parquet")
    a = homes.split_labelled(df).select("id", "split")
    b = homes.split_labelled(df.repartition(7).orderBy("sale_price")).select("id", "split")
    n = df.where("sale_price is not null").count()
    assert a.where("split = 'validation'").count() == math.ceil(0.25 * n)
    assert a.exceptAll(b).count() == 0
    c = homes.split_labelled(df, seed=2).select("id", "split")
    assert a.exceptAll(c).count() > 0


def test_feature_matrix_against_pandas(spark, data_root):
    root = f"{data_root}/odd"
    got = homes.home_feature_matrix(spark, root).toPandas()
    pdf = spark.read.parquet(f"{root}/homes.parquet").toPandas()
    train = pdf[pdf.sale_price.notna()]
    feats = set(got.feature)
    for c in ["lot_area", "lot_frontage", "mas_vnr_area"]:
        assert c in feats
    text = [c for c in pdf.columns if pdf[c].dtype == object]
    for c in text:
        levels = sorted(train[c].dropna().unique())
        if len(levels) < 10:
            mode = train[c].value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
            filled = pdf[c].fillna(mode)
            for lv in levels:
                name = f"{c}={lv}"
                sub = got[got.feature == name].set_index("id")["value"]
                want = (filled == lv).astype(float)
                want.index = pdf.id
                assert (sub.sort_index() == want.sort_index()).all(), name
        else:
            assert not any(f.startswith(c + "=") for f in feats)
    per_home = got.groupby("id").size()
    assert per_home.nunique() == 1 and len(per_home) == len(pdf)
    lf = got[got.feature == "lot_frontage"].set_index("id")["value"]
    raw = pdf.set_index("id")["lot_frontage"]
    bad = raw.isna() | raw.isin([float("inf"), float("-inf")])
    assert (lf[bad[bad].index] == 0).all()


def test_csv_round_trip_equal(spark, data_root):
    root = f"{data_root}/odd"
    back = homes.csv_round_trip(spark, root)
    src = spark.read.parquet(f"{root}/homes.parquet")
    assert back.schema == src.schema or [f.dataType for f in back.schema] == [f.dataType for f in src.schema]
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_uniform_positions_are_a_permutation(spark):
    from pyspark.sql import functions as F

    import quarry.operators.rows as rows
    from quarry.functions.hashing import uniform_from_key
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    df = df.withColumn("u", uniform_from_key("k", 9))
    out = rows.uniform_positions(df, "u", "k", ["g"], rows_per_bucket=100).toPandas()
    for g, grp in out.groupby("g"):
        assert sorted(grp.pos) == list(range(len(grp)))
        ordered = grp.sort_values(["u", "k"])
        assert list(ordered.pos) == list(range(len(grp)))
