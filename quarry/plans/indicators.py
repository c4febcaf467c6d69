"""Country indicator panel (long form): coverage, per-series statistics,
year-on-year changes, correlations, histograms and heat-map grids.

A series is one (country_code, indicator_code) pair with at most one row per
year; rows equal in those three keys are copies.  Series-level jobs shuffle the
raw rows once, hash-partitioned by the series key: the de-duplication, the
aggregates and the windows that follow all reuse that partitioning, and a
series (a few dozen years) never makes a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import pearson, sample_sd
from quarry.operators.stats import equal_width_histogram
from quarry.operators.timeseries import periods_between
from quarry.sources.tables import read_table

SERIES = ["country_code", "indicator_code"]
GDP_PATTERN = r"GDP per capita \(constant"
CO2_PATTERN = r"CO2 emissions \(metric"


def _indicators(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "indicators")


def series_rows(indicators: DataFrame) -> DataFrame:
    """One row per (country_code, indicator_code, year), partitioned by series."""
    cols = ["country_code", "indicator_code", "year", "value"]
    return (indicators.select(*cols).repartition(*SERIES)
            .dropDuplicates(["country_code", "indicator_code", "year"]))


def indicator_rows(indicators: DataFrame, pattern: str) -> DataFrame:
    """Distinct rows whose indicator_name matches ``pattern`` (unanchored, case-sensitive)."""
    return (indicators.where(F.col("indicator_name").rlike(pattern))
            .select("country_code", "indicator_code", "year", "value")
            .dropDuplicates(["country_code", "indicator_code", "year"]))


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _indicators(spark, tables_dir)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_name").alias("n_country_names"),
        F.count_distinct("country_code").alias("n_country_codes"),
        F.count_distinct("indicator_name").alias("n_indicators"),
        F.count_distinct("year").alias("n_years"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"))


def indicator_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = series_rows(_indicators(spark, tables_dir)).where(F.col("value").isNotNull())
    return rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        sample_sd("value").alias("sd_value"))


def indicator_within_sd(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = series_rows(_indicators(spark, tables_dir)).where(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES)
    m = F.avg("value").over(w)
    s = F.stddev_samp("value").over(w)
    n = F.count("value").over(w)
    scored = rows.withColumns({"_m": m, "_s": s, "_n": n})
    keep = (F.col("_n") > 1) & (F.col("_s") > 0) & (F.col("value") > F.col("_m") - F.col("_s")) \
        & (F.col("value") < F.col("_m") + F.col("_s"))
    return scored.where(keep).select("country_code", "indicator_code", "year", "value")


def indicator_first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = series_rows(_indicators(spark, tables_dir))
    w = Window.partitionBy(*SERIES).orderBy("year")
    prev_year, prev_value = F.lag("year").over(w), F.lag("value").over(w)
    out = rows.select("country_code", "indicator_code", "year", "value",
                      prev_year.alias("prev_year"), prev_value.alias("prev_value"))
    diff = F.col("value") - F.col("prev_value")
    return out.withColumns({"diff": diff}).withColumn(
        "pct_of_current", F.lit(100.0) * F.try_divide(F.col("diff"), F.col("value")))


def indicator_pair_correlation(spark: SparkSession, tables_dir: str,
                               x_pattern: str = GDP_PATTERN, y_pattern: str = CO2_PATTERN) -> DataFrame:
    """Per country, Pearson r of two indicators paired by year (never by position)."""
    df = _indicators(spark, tables_dir)
    x = indicator_rows(df, x_pattern).where(F.col("value").isNotNull()) \
        .select("country_code", "year", F.col("value").alias("x"))
    y = indicator_rows(df, y_pattern).where(F.col("value").isNotNull()) \
        .select("country_code", "year", F.col("value").alias("y"))
    pairs = x.join(y, ["country_code", "year"])
    return pairs.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), pearson("x", "y").alias("r"))


def indicator_year_histogram(spark: SparkSession, tables_dir: str, pattern: str = CO2_PATTERN,
                             year: int = 2011, bins: int = 10) -> DataFrame:
    rows = indicator_rows(_indicators(spark, tables_dir).where(F.col("year") == year), pattern)
    return equal_width_histogram(rows.where(F.col("value").isNotNull()), "value", bins)


def indicator_year_grid(spark: SparkSession, tables_dir: str, pattern: str = CO2_PATTERN) -> DataFrame:
    """Every country x every year from the first to the last year in the table,
    with the indicator's value or null."""
    df = _indicators(spark, tables_dir)
    years = df.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = periods_between(df, ["country_code"], "year",
                           years.select("lo").scalar(), years.select("hi").scalar())
    values = indicator_rows(df, pattern).select("country_code", "year", "value")
    return grid.join(values, ["country_code", "year"], "left").select("country_code", "year", "value")


def indicator_profile(spark: SparkSession, tables_dir: str, country_code: str | None = None,
                      year: int = 2011) -> DataFrame:
    """The exploration as one long table ``(section, item, year, value)``:

    * ``coverage``   -- counts of rows, countries, indicators and years;
    * ``series``     -- one country's CO2-per-capita series by year (by default
      the country with the most CO2 rows, smallest code on ties);
    * ``cross_section`` -- summary of CO2 per capita across countries in ``year``;
    * ``correlation`` -- the chosen country's GDP/CO2 correlation.
    """
    df = _indicators(spark, tables_dir)
    cov = indicator_coverage(spark, tables_dir)
    coverage = cov.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in cov.columns
    ])).alias("r")).select(F.lit("coverage").alias("section"), "r.item",
                           F.lit(None).cast("int").alias("year"), "r.value")
    co2 = indicator_rows(df, CO2_PATTERN)
    if country_code is None:
        chosen = (co2.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), "country_code").limit(1).select("country_code"))
    else:
        chosen = spark.createDataFrame([(country_code,)], "country_code string")
    series = co2.join(chosen, "country_code").select(
        F.lit("series").alias("section"), F.col("country_code").alias("item"), "year", "value")
    cross = (co2.where((F.col("year") == year) & F.col("value").isNotNull())
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("value").alias("mean"),
                  F.min("value").alias("min"), F.max("value").alias("max"),
                  sample_sd("value").alias("sd")))
    cross_rows = cross.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in ["n", "mean", "min", "max", "sd"]
    ])).alias("r")).select(F.lit("cross_section").alias("section"), "r.item",
                           F.lit(year).alias("year"), "r.value")
    corr = (indicator_pair_correlation(spark, tables_dir).join(chosen, "country_code")
            .select(F.lit("correlation").alias("section"), F.col("country_code").alias("item"),
                    F.lit(None).cast("int").alias("year"), F.col("r").alias("value")))
    return coverage.unionByName(series).unionByName(cross_rows).unionByName(corr)


# DuckDB statements of what the indicator jobs return, over a view named indicators.
_SERIES_SQL = """(SELECT DISTINCT ON (country_code, indicator_code, year)
  country_code, indicator_code, year, value FROM indicators)"""

INDICATOR_COVERAGE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT country_name) AS n_country_names,
  count(DISTINCT country_code) AS n_country_codes, count(DISTINCT indicator_name) AS n_indicators,
  count(DISTINCT year) AS n_years, min(year) AS min_year, max(year) AS max_year,
  count(*) FILTER (WHERE value IS NULL) AS n_null_values FROM indicators
"""

INDICATOR_SERIES_STATS_SQL = f"""
SELECT country_code, indicator_code, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
  avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
  CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS sd_value
FROM {_SERIES_SQL} WHERE value IS NOT NULL GROUP BY 1, 2
"""

INDICATOR_WITHIN_SD_SQL = f"""
WITH s AS (SELECT *, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd, count(*) OVER w AS n
  FROM {_SERIES_SQL} WHERE value IS NOT NULL WINDOW w AS (PARTITION BY country_code, indicator_code))
SELECT country_code, indicator_code, year, value FROM s
WHERE n > 1 AND sd > 0 AND value > m - sd AND value < m + sd
"""

INDICATOR_FIRST_DIFFERENCE_SQL = f"""
SELECT country_code, indicator_code, year, value, lag(year) OVER w AS prev_year,
  lag(value) OVER w AS prev_value, value - lag(value) OVER w AS diff,
  100.0 * (value - lag(value) OVER w) / NULLIF(value, 0) AS pct_of_current
FROM {_SERIES_SQL} WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)
"""

INDICATOR_PAIR_CORRELATION_SQL = f"""
WITH x AS (SELECT country_code, year, value AS x FROM indicators
    WHERE regexp_matches(indicator_name, 'GDP per capita \\(constant') AND value IS NOT NULL),
y AS (SELECT country_code, year, value AS y FROM indicators
    WHERE regexp_matches(indicator_name, 'CO2 emissions \\(metric') AND value IS NOT NULL),
xd AS (SELECT DISTINCT * FROM x), yd AS (SELECT DISTINCT * FROM y)
SELECT country_code, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN greatest(-1, least(1, corr(x, y))) END AS r
FROM xd JOIN yd USING (country_code, year) GROUP BY country_code
"""

INDICATOR_YEAR_GRID_SQL = """
WITH c AS (SELECT DISTINCT country_code FROM indicators),
yr AS (SELECT CAST(range AS INTEGER) AS year FROM range((SELECT min(year) FROM indicators),
       (SELECT max(year) FROM indicators) + 1)),
v AS (SELECT DISTINCT ON (country_code, indicator_code, year) country_code, year, value FROM indicators
      WHERE regexp_matches(indicator_name, 'CO2 emissions \\(metric'))
SELECT c.country_code, yr.year, v.value FROM c CROSS JOIN yr
LEFT JOIN v ON v.country_code = c.country_code AND v.year = yr.year
"""
