"""Housing table: missing-value handling, description, splits and feature matrices.

Labelled homes (a sale price) are the training population; everything learned
(means, columns to drop, levels) is learned on them and applied to every home.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import (
    CategoricalEncoder,
    MeanImputer,
    clean_numeric,
    is_floating,
    numeric_columns,
    string_columns,
)
from quarry.operators.rows import exact_split
from quarry.operators.stats import describe, null_profile
from quarry.session import output_path
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.writers import write_table

LABEL = "sale_price"
KEY = "id"
SIZE_FEATURES = ["lot_area", "year_built", "first_flr_sf", "second_flr_sf", "full_bath",
                 "bedroom_abv_gr", "tot_rms_abv_grd"]
IMPUTED = ["lot_frontage", "garage_yr_blt", "mas_vnr_area"]
SPLIT_SEED = 1


def _homes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "homes")


def labelled(homes: DataFrame) -> DataFrame:
    return homes.where(F.col(LABEL).isNotNull())


def unlabelled(homes: DataFrame) -> DataFrame:
    return homes.where(F.col(LABEL).isNull())


def home_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null (or NaN, in floating columns) cells per column, in table order, plus '*'."""
    df = _homes(spark, tables_dir)
    missing = {c: (F.col(c).isNull() | F.isnan(F.col(c))) if is_floating(df, c) else F.col(c).isNull()
               for c in df.columns}
    return (null_profile(df, missing).orderBy("pos")
            .select("column", "n_missing", (F.col("n_missing") > 0).alias("any_missing")))


def _missing_cell(df: DataFrame, c: str) -> Column:
    x = F.col(c)
    if is_floating(df, c):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return x.isNull()


def home_drop_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with a missing training cell are dropped from all homes (written
    beside); returns the per-column decision."""
    homes = _homes(spark, tables_dir)
    candidates = [c for c in homes.columns if c not in (LABEL, KEY)]
    prof = null_profile(labelled(homes), {c: _missing_cell(homes, c) for c in candidates})
    decision = (prof.where(F.col("column") != "*").orderBy("pos")
                .select("column", F.col("n_missing").alias("n_missing_train"),
                        (F.col("n_missing") > 0).alias("dropped")))
    decided = decision.collect()  # one row per column
    dropped = [r["column"] for r in decided if r["dropped"]]
    write_table(homes.drop(*dropped), output_path(spark, "home_drop_null_columns", tables_dir, "homes"))
    return decision


def home_impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = _homes(spark, tables_dir)
    imputer = MeanImputer.fit(labelled(homes), IMPUTED)
    flags = [clean_numeric(homes, c).isNull().alias(f"{c}_was_missing") for c in IMPUTED]
    return homes.select(KEY, *imputer.columns(homes), *flags)


def _describe_columns(homes: DataFrame) -> list[str]:
    return numeric_columns(homes)


def home_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = _homes(spark, tables_dir)
    return describe(labelled(homes), _describe_columns(homes))


def home_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    homes = _homes(spark, tables_dir)
    return describe(labelled(homes), _describe_columns(homes), approx=True)


def split_labelled(homes: DataFrame, validation_share: float = 0.25, seed: int = SPLIT_SEED,
                   validation_size: str = "ceil") -> DataFrame:
    """Labelled homes with a ``split`` column of exact sizes, seeded by the ids."""
    return exact_split(labelled(homes), KEY, seed, validation_share, "validation", "train",
                       first_size=validation_size)


def home_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_labelled(_homes(spark, tables_dir)).select(KEY, "split")


def feature_plan(homes: DataFrame, train: DataFrame, max_levels: int = 10
                 ) -> tuple[list[str], CategoricalEncoder, list[Column]]:
    """Numeric features (null, NaN, infinity -> 0) plus one-hot low-cardinality
    text features learned on ``train``; returns names, encoder and columns."""
    nums = numeric_columns(homes, exclude=(KEY, LABEL))
    enc = CategoricalEncoder.fit(train, string_columns(homes), max_levels)
    cols = [F.coalesce(clean_numeric(homes, c), F.lit(0.0)).alias(c) for c in nums] + enc.columns()
    return nums + enc.feature_names(), enc, cols


def home_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (id, feature, value) features of every home."""
    homes = _homes(spark, tables_dir)
    names, _, cols = feature_plan(homes, labelled(homes))
    wide = homes.select(KEY, *cols)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in names])
    return wide.select(KEY, F.explode(pairs).alias("p")).select(KEY, "p.feature", "p.value")


PRICE_TERMS = ["lot_area", "year_built", "first_flr_sf", "second_flr_sf", "full_bath", "bedroom_abv_gr", "tot_rms_abv_grd",
               "overall_qual", "house_style", "neighborhood", "neighborhood:first_flr_sf"]


def home_price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature, house style and neighbourhood adds to the price, all else being equal.

    A square foot of the first floor may be worth more in one neighbourhood than in another.  Terms
    that follow from earlier ones have no estimate."""
    from quarry.functions.distributions import t_two_sided_p_value
    from quarry.models.gram import ols
    from quarry.operators.design import Design
    homes = labelled(_homes(spark, tables_dir)).where(F.abs(LABEL) < float("inf"))
    rows = []
    if not homes.isEmpty():
        design = Design.fit(homes, PRICE_TERMS)
        fit = ols(design.moments(homes, LABEL), list(design.columns), LABEL)
        free = fit.n - fit.rank
        for i, (term, estimate) in enumerate(zip(["(intercept)", *design.columns], [fit.intercept, *fit.coef])):
            if math.isnan(estimate):
                rows.append((term, None, None, None, None))
                continue
            error = math.sqrt(fit.cov[i, i]) if free > 0 else None
            t = float(estimate / error) if error else None
            rows.append((term, float(estimate), error, t, t_two_sided_p_value(t, free) if t is not None else None))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quarry.sources.csv import read_csv, write_csv
    path = output_path(spark, "csv_round_trip", tables_dir, "homes_csv")
    write_csv(_homes(spark, tables_dir), path)
    return read_csv(spark, path, SCHEMAS["homes"])


# DuckDB statements of the housing jobs, over a view named homes.
_HOME_COLUMNS = [f.name for f in SCHEMAS["homes"].fields]
_FLOATING = {"sale_price", "lot_frontage", "garage_yr_blt", "mas_vnr_area"}
_NUMERIC = [c for c in _HOME_COLUMNS[:13]]


def _nan_check(c: str, with_inf: bool) -> str:
    if c not in _FLOATING:
        return f"{c} IS NULL"
    extra = f" OR isinf({c})" if with_inf else ""
    return f"{c} IS NULL OR isnan({c}){extra}"


HOME_NULL_PROFILE_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS name, count(*) FILTER (WHERE {_nan_check(c, False)}) AS n FROM homes"
    for i, c in enumerate(_HOME_COLUMNS)) + """)
SELECT name AS "column", n AS n_missing, n > 0 AS any_missing FROM c
UNION ALL SELECT '*', sum(n)::BIGINT, sum(n) > 0 FROM c
"""

HOME_DROP_NULL_COLUMNS_SQL = "WITH t AS (SELECT * FROM homes WHERE sale_price IS NOT NULL), c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS name, count(*) FILTER (WHERE {_nan_check(c, True)}) AS n FROM t"
    for c in _HOME_COLUMNS if c not in ("id", "sale_price")) + """)
SELECT name AS "column", n AS n_missing_train, n > 0 AS dropped FROM c
"""

HOME_IMPUTE_MEAN_SQL = """
WITH h AS (SELECT id, sale_price,
  CASE WHEN isnan(lot_frontage) OR isinf(lot_frontage) THEN NULL ELSE lot_frontage END AS lf,
  CASE WHEN isnan(garage_yr_blt) OR isinf(garage_yr_blt) THEN NULL ELSE garage_yr_blt END AS gy,
  CASE WHEN isnan(mas_vnr_area) OR isinf(mas_vnr_area) THEN NULL ELSE mas_vnr_area END AS mv FROM homes),
m AS (SELECT avg(lf) AS lf, avg(gy) AS gy, avg(mv) AS mv FROM h WHERE sale_price IS NOT NULL)
SELECT id, coalesce(h.lf, m.lf) AS lot_frontage, coalesce(h.gy, m.gy) AS garage_yr_blt,
  coalesce(h.mv, m.mv) AS mas_vnr_area, h.lf IS NULL AS lot_frontage_was_missing,
  h.gy IS NULL AS garage_yr_blt_was_missing, h.mv IS NULL AS mas_vnr_area_was_missing
FROM h, m
"""


def _describe_sql(c: str) -> str:
    v = f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END" if c in _FLOATING else f"{c}::DOUBLE"
    return (f"SELECT '{c}' AS name, count(v) AS count, avg(v) AS mean, "
            f"CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, "
            f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
            f"max(v) AS max FROM (SELECT {v} AS v FROM homes WHERE sale_price IS NOT NULL)")


HOME_DESCRIBE_SQL = "SELECT name AS \"column\", * EXCLUDE (name) FROM (" + \
    " UNION ALL ".join(_describe_sql(c) for c in _NUMERIC) + ")"
