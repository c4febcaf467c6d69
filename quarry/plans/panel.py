"""Country panel and the speech-and-inequality modelling table.

The raw yearly export holds numbers as text with ``..`` for missing values and
footer rows; it is parsed into a numeric panel with log and income-share
columns, then joined to per-speech trade mentions by country and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import to_number
from quarry.functions.stats import pearson, sample_sd
from quarry.plans.speeches import dictionary_counts
from quarry.session import output_path
from quarry.sources.corpus import corpus
from quarry.sources.tables import PANEL_TEXT_COLUMNS, read_table
from quarry.sources.writers import write_table

PREDICTORS = ["trade_mentions", "log_tax", "trade_openness", "unem", "pop_growth", "log_pop",
              "gdp_pc_growth", "log_gdp_pc"]
TARGETS = ["poverty", "gini", "income_share"]
PANEL_VARIABLES = ["gini", "poverty", "income_high20", "income_third20", "income_fourth20", "income_low20",
                   "log_tax", "trade_openness", "unem", "pop_growth", "log_pop", "gdp_pc_growth", "log_gdp_pc"]
SUMMARY_VARIABLES = ["trade_mentions", "gini", "poverty", "income_high20", "income_third20",
                     "income_fourth20", "income_low20", "log_tax", "trade_openness", "unem", "pop_growth",
                     "log_pop", "gdp_pc_growth", "log_gdp_pc", "income_share"]
PANEL_COLUMNS = ["country_code", "country_name", "year", "log_gdp_pc", "gdp_pc_growth", "log_pop",
                 "pop_growth", "unem", "trade_openness", "log_tax", "gini", "poverty", "income_high20",
                 "income_third20", "income_fourth20", "income_low20", "income_share"]
MODEL_COLUMNS = ["doc_id", "country", "year", "trade_mentions", "gini", "poverty", "income_high20",
                 "income_third20", "income_fourth20", "income_low20", "log_tax", "trade_openness", "unem",
                 "pop_growth", "log_pop", "gdp_pc_growth", "log_gdp_pc", "income_share"]
FIRST_MODEL_YEAR = 1995


def positive_log(c: Column) -> Column:
    return F.when(c > 0, F.log(c))


def income_share(high: Column, third: Column, fourth: Column, low: Column) -> Column:
    """Top fifth's share minus the third, fourth and bottom fifths; null if any is null."""
    return high - third - fourth - low


def parse_panel(raw: DataFrame) -> DataFrame:
    """Numeric panel, one row per (country_code, year); footers and copies removed."""
    rows = (raw.where(F.col("time").isNotNull() & F.col("country_code").isNotNull())
            .dropDuplicates(["country_code", "country_name", "time"]))
    v = {c: to_number(c) for c in PANEL_TEXT_COLUMNS}
    parsed = rows.select(
        "country_code", "country_name", F.col("time").alias("year"),
        positive_log(v["gdp_pc"]).alias("log_gdp_pc"), v["gdp_pc_growth"].alias("gdp_pc_growth"),
        positive_log(v["pop"]).alias("log_pop"), v["pop_growth"].alias("pop_growth"),
        v["unem"].alias("unem"), v["trade"].alias("trade_openness"),
        positive_log(v["tax"]).alias("log_tax"), v["gini"].alias("gini"), v["poverty"].alias("poverty"),
        v["income_high20"].alias("income_high20"), v["income_third20"].alias("income_third20"),
        v["income_fourth20"].alias("income_fourth20"), v["income_low20"].alias("income_low20"))
    return parsed.withColumn("income_share", income_share(
        F.col("income_high20"), F.col("income_third20"), F.col("income_fourth20"), F.col("income_low20")))


def country_panel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = parse_panel(read_table(spark, tables_dir, "country_panel"))
    return write_table(panel.select(*PANEL_COLUMNS), output_path(spark, "country_panel_load", tables_dir, "panel"))


def join_model_table(mentions: DataFrame, panel: DataFrame, first_year: int = FIRST_MODEL_YEAR) -> DataFrame:
    """Speeches joined to their country's panel row of the same year, years >= first_year."""
    m = mentions.where(F.col("year") >= first_year).select("doc_id", "country", "year", "trade_mentions")
    p = panel.where(F.col("year") >= first_year).withColumnRenamed("country_code", "country")
    return m.join(p, ["country", "year"]).select(*MODEL_COLUMNS)


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentions = dictionary_counts(corpus(read_table(spark, tables_dir, "speeches")))
    panel = parse_panel(read_table(spark, tables_dir, "country_panel"))
    return join_model_table(mentions, panel)


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(model_rows(spark, tables_dir), output_path(spark, "model_table", tables_dir, "model"))


def long_variables(df: DataFrame, variables: list[str], key: str = "doc_id") -> DataFrame:
    """(key, variable, value) for every non-null value."""
    arr = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                    for v in variables])
    return (df.select(key, F.explode(arr).alias("p")).select(key, "p.variable", "p.value")
            .where(F.col("value").isNotNull()))


def summary_table(df: DataFrame, variables: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                    for v in variables])
    stats = (df.select(F.explode(arr).alias("p")).select("p.variable", "p.value")
             .groupBy("variable").agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                      sample_sd("value").alias("sd"), F.min("value").alias("min"),
                                      F.max("value").alias("max")))
    return stats


def panel_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_table(model_rows(spark, tables_dir), SUMMARY_VARIABLES)


def corr_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix, every ordered pair.  Each unordered pair is
    computed once (partial aggregates of its sums) and mirrored."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                    for a, b in pairs])
    long = df.select(F.explode(arr).alias("p")).select("p.a", "p.b", "p.x", "p.y")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    upper = long.groupBy("a", "b").agg(F.count_if(both).alias("n_pairs"), pearson("x", "y").alias("r"))
    upper = upper.withColumn("r", F.when((F.col("a") == F.col("b")) & F.col("r").isNotNull(), F.lit(1.0))
                             .otherwise(F.col("r")))
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"),
                                                         "n_pairs", "r")
    return upper.unionByName(lower).select(F.col("a").alias("var_a"), F.col("b").alias("var_b"), "n_pairs", "r")


def panel_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corr_matrix(model_rows(spark, tables_dir), SUMMARY_VARIABLES)


def standardize_long(df: DataFrame, variables: list[str], key: str = "doc_id") -> DataFrame:
    """(key, variable, value, z) with z from the variable's mean and sample sd.
    The per-variable statistics are one small aggregate joined back by broadcast
    (one row per variable)."""
    long = long_variables(df, variables, key)
    stats = long.groupBy("variable").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"),
                                         F.count(F.lit(1)).alias("n"))
    joined = long.join(F.broadcast(stats), "variable")
    z = F.when((F.col("n") > 1) & (F.col("s") > 0), (F.col("value") - F.col("m")) / F.col("s"))
    return joined.select(key, "variable", "value", z.alias("z"))


def panel_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_long(model_rows(spark, tables_dir), SUMMARY_VARIABLES)


# DuckDB statements of the panel jobs, over views country_panel and speeches.
def _num(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _log(c: str) -> str:
    return f"CASE WHEN {_num(c)} > 0 THEN ln({_num(c)}) END"


COUNTRY_PANEL_LOAD_SQL = f"""
SELECT country_code, country_name, time AS year, {_log('gdp_pc')} AS log_gdp_pc,
  {_num('gdp_pc_growth')} AS gdp_pc_growth, {_log('pop')} AS log_pop, {_num('pop_growth')} AS pop_growth,
  {_num('unem')} AS unem, {_num('trade')} AS trade_openness, {_log('tax')} AS log_tax, {_num('gini')} AS gini,
  {_num('poverty')} AS poverty, {_num('income_high20')} AS income_high20,
  {_num('income_third20')} AS income_third20, {_num('income_fourth20')} AS income_fourth20,
  {_num('income_low20')} AS income_low20,
  {_num('income_high20')} - {_num('income_third20')} - {_num('income_fourth20')} - {_num('income_low20')}
    AS income_share
FROM (SELECT DISTINCT ON (country_code, country_name, time) * FROM country_panel
      WHERE time IS NOT NULL AND country_code IS NOT NULL)
"""


def _model_table_sql() -> str:
    from quarry.plans.speeches import SPEECH_DICTIONARY_COUNTS_SQL
    return f"""
WITH m AS ({SPEECH_DICTIONARY_COUNTS_SQL}), p AS ({COUNTRY_PANEL_LOAD_SQL})
SELECT m.doc_id, m.country, m.year, m.trade_mentions, p.gini, p.poverty, p.income_high20, p.income_third20,
  p.income_fourth20, p.income_low20, p.log_tax, p.trade_openness, p.unem, p.pop_growth, p.log_pop,
  p.gdp_pc_growth, p.log_gdp_pc, p.income_share
FROM m JOIN p ON p.country_code = m.country AND p.year = m.year WHERE m.year > 1994
"""


MODEL_TABLE_SQL = _model_table_sql()

PANEL_SUMMARY_TABLE_SQL = "WITH t AS (" + MODEL_TABLE_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{v}' AS variable, count({v}) AS n, avg({v}) AS mean, "
    f"CASE WHEN count({v}) > 1 THEN stddev_samp({v}) END AS sd, min({v})::DOUBLE AS min, max({v})::DOUBLE AS max FROM t"
    for v in SUMMARY_VARIABLES)


def imputation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quarry.models.imputation import multiple_imputation
    panel = parse_panel(read_table(spark, tables_dir, "country_panel"))
    return multiple_imputation(panel, ["country_code", "year"], PANEL_VARIABLES, m=5, sweeps=3, seed=1)


def panel_multiple_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five imputations of every missing cell of the thirteen panel variables, written as a table."""
    return write_table(imputation_table(spark, tables_dir),
                       output_path(spark, "panel_multiple_imputation", tables_dir, "imputations"))


def complete_panel(panel: DataFrame, imputations: DataFrame, imputation: int = 1) -> DataFrame:
    """The panel with null cells of the imputed variables taken from one imputation;
    income_share is recomputed from the completed parts."""
    fills = (imputations.where(F.col("imputation") == imputation)
             .groupBy("country_code", "year").pivot("variable", PANEL_VARIABLES).agg(F.first("value")))
    fills = fills.select("country_code", "year", *[F.col(v).alias(f"_fill_{v}") for v in PANEL_VARIABLES])
    joined = panel.join(fills, ["country_code", "year"], "left")
    done = joined.select("country_code", "country_name", "year",
                         *[F.coalesce(F.col(v), F.col(f"_fill_{v}")).alias(v) for v in PANEL_VARIABLES])
    done = done.withColumn("income_share", income_share(
        F.col("income_high20"), F.col("income_third20"), F.col("income_fourth20"), F.col("income_low20")))
    return done.select(*PANEL_COLUMNS)


def panel_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = parse_panel(read_table(spark, tables_dir, "country_panel"))
    imps = panel_multiple_imputation(spark, tables_dir)
    return write_table(complete_panel(panel, imps), output_path(spark, "panel_completed", tables_dir, "panel"))
