import pytest

from quarry.plans import indicators as ind
from tests.oracle import assert_same

CASES = [
    (ind.indicator_coverage, ind.INDICATOR_COVERAGE_SQL),
    (ind.indicator_series_stats, ind.INDICATOR_SERIES_STATS_SQL),
    (ind.indicator_within_sd, ind.INDICATOR_WITHIN_SD_SQL),
    (ind.indicator_first_difference, ind.INDICATOR_FIRST_DIFFERENCE_SQL),
    (ind.indicator_pair_correlation, ind.INDICATOR_PAIR_CORRELATION_SQL),
    (ind.indicator_year_grid, ind.INDICATOR_YEAR_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_year_histogram_against_numpy(spark, data_root):
    import numpy as np
    root = f"{data_root}/sf0.01"
    out = ind.indicator_year_histogram(spark, root).orderBy("bin").collect()
    pdf = spark.read.parquet(f"{root}/indicators.parquet").toPandas()
    sel = pdf[pdf.indicator_name.str.contains(r"CO2 emissions \(metric") & (pdf.year == 2011)]
    sel = sel.drop_duplicates(["country_code", "indicator_code", "year"]).dropna(subset=["value"])
    if sel.empty:
        assert out == []
        return
    counts, _ = np.histogram(sel.value.to_numpy(), bins=10)
    assert [r.n for r in out] == list(counts)
    assert sum(r.n for r in out) == len(sel)


def test_histogram_constant_and_empty(spark):
    from quarry.operators.stats import equal_width_histogram
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    rows = equal_width_histogram(df, "v").orderBy("bin").collect()
    assert [r.n for r in rows] == [2] + [0] * 9
    assert all(r.lower == 2.0 and r.upper == 2.0 for r in rows)
    assert equal_width_histogram(df.where("v > 5"), "v").count() == 0


def test_profile_runs(spark, data_root):
    out = ind.indicator_profile(spark, f"{data_root}/sf0.01").collect()
    assert {r.section for r in out} >= {"coverage", "cross_section"}
