import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.models.imputation import multiple_imputation
from quarry.plans.panel import PANEL_VARIABLES, complete_panel, parse_panel


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return parse_panel(spark.read.parquet(f"{data_root}/odd/country_panel.parquet")).cache()


@pytest.fixture(scope="module")
def imputed(panel):
    return multiple_imputation(panel, ["country_code", "year"], PANEL_VARIABLES, m=5, sweeps=2, seed=3).cache()


def test_every_gap_filled_five_times_with_observed_values(panel, imputed):
    long = panel.select("country_code", "year", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in PANEL_VARIABLES])).alias("c")
    ).select("country_code", "year", "c.variable", "c.value")
    gaps = long.where(F.col("value").isNull()).drop("value")
    counts = imputed.groupBy("country_code", "year", "variable").count()
    assert counts.where("count != 5").count() == 0
    assert counts.count() == gaps.count()
    assert counts.drop("count").exceptAll(gaps).count() == 0
    observed = long.where(F.col("value").isNotNull()).select("variable", "value").distinct()
    assert imputed.select("variable", "value").join(observed, ["variable", "value"], "left_anti").count() == 0


def test_same_seed_same_values(panel, imputed):
    again = multiple_imputation(panel, ["country_code", "year"], PANEL_VARIABLES, m=5, sweeps=2, seed=3)
    assert again.exceptAll(imputed).count() == 0


def test_completed_panel_keeps_observed(panel, imputed):
    done = complete_panel(panel, imputed)
    assert done.count() == panel.count()
    for v in PANEL_VARIABLES:
        has_values = panel.where(F.col(v).isNotNull()).count() > 0
        if has_values:
            assert done.where(F.col(v).isNull()).count() == 0
    joined = panel.alias("a").join(done.alias("b"), ["country_code", "year"])
    for v in PANEL_VARIABLES:
        assert joined.where(F.col(f"a.{v}").isNotNull() & (F.col(f"a.{v}") != F.col(f"b.{v}"))).count() == 0


def test_fills_do_not_depend_on_the_number_of_buckets(panel):
    one, many = (multiple_imputation(panel, ["country_code", "year"], PANEL_VARIABLES, m=1, sweeps=1, seed=3, buckets=b) for b in (1, 50))
    assert many.where("value is null").count() == 0
    assert one.exceptAll(many).count() == 0 and one.count() == many.count()


def test_curved_relations_and_variables_without_values(spark):
    """Made-up rows: b is the square of a.  A line through them would fill gaps with middling values."""
    dice = np.random.default_rng(6)
    a = dice.normal(size=1500)
    rows = [(i, float(x), None if i % 5 == 0 else float(x ** 2 + e), None) for i, (x, e) in enumerate(zip(a, dice.normal(size=1500) * 0.05))]
    df = spark.createDataFrame(rows, "id long, a double, b double, none double")
    fills = multiple_imputation(df, ["id"], ["a", "b", "none"], m=2, sweeps=2, seed=1).toPandas()
    assert fills.groupby("variable").size().to_dict() == {"b": 600, "none": 3000}
    assert fills.loc[fills.variable == "none", "value"].isna().all()
    b = fills[fills.variable == "b"]
    error = np.sqrt(np.mean((b.value - a[b.id] ** 2) ** 2))
    assert error < 0.35 * np.std(a ** 2)
