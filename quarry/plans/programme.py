"""Youth programme evaluation: survey clean-up, attendance join and the tests of
whether exposure (sessions, minutes, outcomes) relates to two outcomes.

All six (outcome, exposure) fits come from one aggregate over the cleaned
table unpivoted to (outcome, exposure, x, y) rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import to_number
from quarry.functions.distributions import t_p_value
from quarry.functions.stats import sample_sd
from quarry.operators.regression import long_pairs, simple_fit_stats, simple_fit_sums
from quarry.session import output_path
from quarry.sources.csv import read_raw_csv
from quarry.sources.headers import with_repaired_names
from quarry.sources.tables import SCHEMAS, SURVEY_SCORE_COLUMNS, read_table
from quarry.sources.writers import write_table

OUTCOMES = ["rosenberg_2diff", "qualifications"]
EXPOSURES = ["number_attended", "minutes", "outcomes"]

#: Each measure's column in the first and in the later questionnaire.
SCORES = {
    "rosenberg": ("rosenberg_base", "rosenberg_2nd"),
    **{area: (f"outcome_{area}base", f"outcome_{area}2nd") for area in ("make", "hope", "well", "edu", "com", "cho")},
    "star": ("outcome_start", "outcome_final"),
}

#: Columns of the raw survey export with a header of their own, by repaired name.
EXPORT_HEADERS = {"rosenberg_base": "Rosenberg_Questionnaire", "outcome_makebase": "Outcome_Star__Youth_Star_"}
#: The blank headers, numbered from 0, over the other survey columns in table order.
EXPORT_BLANKS = [1, 3, 4, 5, 8, 14, 16, 18, 20, 22, 25, 26, 29, 30, 33, 34, 37, 38, 41, 42, 45, 46, 47, 48, 50]


def clean_gender(c: Column) -> Column:
    g = F.lower(F.trim(c))
    return (F.when(g.isin("male", "m"), F.lit("Male"))
            .when(g.isin("female", "f"), F.lit("Female"))
            .when(g.isNull() | (g == ""), F.lit(None).cast("string"))
            .otherwise(F.lit("Other")))


def clean_ethnicity(c: Column) -> Column:
    first = F.substring_index(c, " ", 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(first == "", F.lit("Others")).otherwise(first)


def leading_int(c: Column) -> Column:
    return F.substring_index(F.trim(c), " ", 1).try_cast("int")


def duration_minutes(c: Column) -> Column:
    """``H:M:S`` text to 60 * H + M; seconds are dropped and hours may exceed 23."""
    parts = F.split(c, ":")
    h = F.get(parts, 0).try_cast("long")
    m = F.get(parts, 1).try_cast("long")
    return h * 60 + m


def clean_participants(survey: DataFrame, attendance: DataFrame) -> DataFrame:
    """Full join of distinct survey rows and attendance on (name, first_attended),
    keeping rows with attendance counts and hours, cleaned to typed columns."""
    s = survey.distinct().alias("s")
    a = attendance.alias("a")
    cond = (F.col("s.name") == F.col("a.name")) & (F.col("s.first_attended") == F.col("a.first_attended"))
    joined = s.join(a, cond, "full")
    joined = joined.where(F.col("a.number_attended").isNotNull() & F.col("a.hours_attended").isNotNull())
    return joined.select(
        F.coalesce(F.col("s.name"), F.col("a.name")).alias("name"),
        F.coalesce(F.col("s.first_attended"), F.col("a.first_attended")).alias("first_attended"),
        leading_int(F.col("s.age")).alias("age"),
        clean_gender(F.col("s.gender")).alias("gender"),
        clean_ethnicity(F.col("s.ethnicity")).alias("ethnicity"),
        *[to_number(F.col(f"s.{c}")).alias(c) for c in SURVEY_SCORE_COLUMNS],
        F.col("a.number_attended").alias("number_attended"),
        duration_minutes(F.col("a.hours_attended")).alias("minutes"))


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return clean_participants(read_table(spark, d, "survey_responses"), read_table(spark, d, "attendance"))


def survey_attendance_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_table(_clean(spark, tables_dir),
                       output_path(spark, "survey_attendance_clean", tables_dir, "participants"))


def _fits(clean: DataFrame, outcomes=OUTCOMES, exposures=EXPOSURES, fit_constant_outcome: bool = True) -> DataFrame:
    return simple_fit_stats(simple_fit_sums(long_pairs(clean, outcomes, exposures), ["outcome", "exposure"]),
                            fit_constant_outcome)


def programme_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = survey_attendance_clean(spark, tables_dir)
    fits = _fits(clean, fit_constant_outcome=False)
    out = fits.select("outcome", "exposure", "n", "r", "t", "df", "p_value", "conf_low", "conf_high",
                      "intercept", "slope", "slope_se", "r2")
    return write_table(out, output_path(spark, "programme_evaluation", tables_dir, "tests"))


def ols_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    fits = _fits(_clean(spark, tables_dir), ["rosenberg_2diff"])
    return fits.select("exposure", "n", "intercept", "slope", "intercept_se", "slope_se",
                       F.col("t").alias("slope_t"), F.col("p_value").alias("slope_p"), "r2", "adj_r2",
                       (F.col("t") * F.col("t")).alias("f_stat"), "sigma")


def glm_gaussian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian identity-link fits (least squares) with deviance and AIC."""
    fits = _fits(_clean(spark, tables_dir), ["qualifications"])
    nd = F.col("n").cast("double")
    ok = F.col("slope").isNotNull()
    aic = nd * F.log(F.lit(2 * math.pi) * F.col("rss") / nd) + nd + F.lit(6.0)
    return fits.select("exposure", "n", "intercept", "slope", "intercept_se", "slope_se",
                       F.col("rss").alias("deviance"), F.when(ok, F.col("syy")).alias("null_deviance"),
                       F.when(ok & (F.col("rss") > 0), aic).alias("aic"))


def regression_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    fits = _fits(_clean(spark, tables_dir))
    model = (F.when(F.col("outcome") == OUTCOMES[0], 0).otherwise(3)
             + F.when(F.col("exposure") == EXPOSURES[0], 1).when(F.col("exposure") == EXPOSURES[1], 2)
             .otherwise(3)).cast("int")
    nd = F.col("n").cast("double")
    icpt_t = F.try_divide(F.col("intercept"), F.col("intercept_se"))
    rows = F.array(
        F.struct(F.lit("(intercept)").alias("term"), F.col("intercept").alias("estimate"),
                 F.col("intercept_se").alias("std_error"), F.col("_icpt_p").alias("p_value")),
        F.struct(F.col("exposure").alias("term"), F.col("slope").alias("estimate"),
                 F.col("slope_se").alias("std_error"), F.col("p_value").alias("p_value")),
        F.struct(F.lit("n").alias("term"), nd.alias("estimate"), F.lit(None).cast("double").alias("std_error"),
                 F.lit(None).cast("double").alias("p_value")),
        F.struct(F.lit("r2").alias("term"), F.col("r2").alias("estimate"),
                 F.lit(None).cast("double").alias("std_error"), F.lit(None).cast("double").alias("p_value")),
        F.struct(F.lit("adj_r2").alias("term"), F.col("adj_r2").alias("estimate"),
                 F.lit(None).cast("double").alias("std_error"), F.lit(None).cast("double").alias("p_value")))
    with_p = fits.withColumn("_icpt_p", t_p_value(icpt_t, F.col("df")))
    return (with_p.select(model.alias("model"), "outcome", F.explode(rows).alias("r"))
            .select("model", "outcome", "r.term", "r.estimate", "r.std_error", "r.p_value"))


def cohort_bar_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = _clean(spark, tables_dir).where(F.col("rosenberg_2diff").isNotNull())
    vals = F.array(
        F.struct(F.lit("gender").alias("variable"), F.col("gender").alias("value")),
        F.struct(F.lit("ethnicity").alias("variable"), F.col("ethnicity").alias("value")),
        F.struct(F.lit("age").alias("variable"), F.col("age").cast("string").alias("value")))
    counts = (cohort.select(F.explode(vals).alias("v")).select("v.variable", "v.value")
              .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n")))
    size = cohort.agg(F.count(F.lit(1)).alias("m")).select("m").scalar()
    return counts.withColumn("prop", F.col("n") / size)


def participant_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_pairs(_clean(spark, tables_dir), OUTCOMES, EXPOSURES, carry=["gender"])


def programme_score_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether scores improved from the first to the later questionnaire: a paired t test per measure.

    One aggregate covers all measures, so each has its row even without answers."""
    def summary(measure: str, before: str, after: str) -> Column:
        both = F.col(before).isNotNull() & F.col(after).isNotNull()
        b, a = F.when(both, F.col(before).cast("double")), F.when(both, F.col(after).cast("double"))
        return F.struct(F.lit(measure).alias("measure"), F.count(b).alias("n"), F.avg(b).alias("mean_before"),
                        F.avg(a).alias("mean_after"), F.avg(a - b).alias("mean_change"), sample_sd(a - b).alias("sd_change"),
                        (F.min(a - b) < F.max(a - b)).alias("varies"))

    wide = _clean(spark, tables_dir).agg(F.array(*[summary(m, *columns) for m, columns in SCORES.items()]).alias("m"))
    t = F.when(F.col("varies"), F.try_divide(F.col("mean_change"), F.col("sd_change") / F.sqrt(F.col("n").cast("double"))))
    return (wide.select(F.inline("m")).withColumn("t", t).withColumn("p_value", t_p_value(F.col("t"), F.col("n") - 1))
            .drop("varies"))


def survey_export(spark: SparkSession, path: str) -> DataFrame:
    """A raw survey export with usable, unique column names (blank, repeated and
    punctuated headers repaired) so columns can then be chosen."""
    return with_repaired_names(read_raw_csv(spark, path))


def load_survey_export(spark: SparkSession, path: str) -> DataFrame:
    """The filled columns of a raw survey export, named as in ``survey_responses``."""
    columns = SCHEMAS["survey_responses"].fieldNames()
    blanks = dict(zip([c for c in columns if c not in EXPORT_HEADERS], EXPORT_BLANKS))
    repaired = EXPORT_HEADERS | {c: f"X_{k}" for c, k in blanks.items()}
    return survey_export(spark, path).select(*[F.col(repaired[c]).alias(c) for c in columns])


# DuckDB statement of the cleaned participant table, over views survey_responses and attendance.
SURVEY_ATTENDANCE_CLEAN_SQL = """
WITH s AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT s.*, a.name AS a_name, a.first_attended AS a_first, a.number_attended, a.hours_attended
      FROM s FULL OUTER JOIN attendance a ON s.name = a.name AND s.first_attended = a.first_attended)
SELECT coalesce(name, a_name) AS name, coalesce(first_attended, a_first) AS first_attended,
  TRY_CAST(split_part(trim(age), ' ', 1) AS INTEGER) AS age,
  CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male'
       WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female'
       WHEN gender IS NULL OR trim(gender) = '' THEN NULL ELSE 'Other' END AS gender,
  CASE WHEN ethnicity IS NULL THEN NULL WHEN split_part(ethnicity, ' ', 1) = '' THEN 'Others'
       ELSE split_part(ethnicity, ' ', 1) END AS ethnicity,
""" + ",\n".join(f"  TRY_CAST(trim({c}) AS DOUBLE) AS {c}" for c in SURVEY_SCORE_COLUMNS) + """,
  number_attended,
  TRY_CAST(split_part(hours_attended, ':', 1) AS BIGINT) * 60
    + TRY_CAST(split_part(hours_attended, ':', 2) AS BIGINT) AS minutes
FROM j WHERE number_attended IS NOT NULL AND hours_attended IS NOT NULL
"""

# DuckDB statement of the six correlation tests, except the p-value.
PROGRAMME_EVALUATION_SQL = """
WITH c AS (""" + SURVEY_ATTENDANCE_CLEAN_SQL + """),
p AS (""" + " UNION ALL ".join(
    f"SELECT '{o}' AS outcome, '{e}' AS exposure, CAST({e} AS DOUBLE) AS x, {o} AS y FROM c "
    f"WHERE {e} IS NOT NULL AND {o} IS NOT NULL" for o in OUTCOMES for e in EXPOSURES) + """),
s AS (SELECT outcome, exposure, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
        regr_sxy(y, x) AS sxy, avg(x) AS xb, avg(y) AS yb FROM p GROUP BY 1, 2),
f AS (SELECT *, n >= 3 AND sxx > 0 AND syy > 0 AS ok, sxy / sqrt(sxx * syy) AS rr FROM s)
SELECT outcome, exposure, n, CASE WHEN ok THEN rr END AS r,
  CASE WHEN ok THEN (sxy / sxx) / sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS t,
  CASE WHEN ok THEN n - 2 END AS df,
  CASE WHEN ok AND n >= 4 THEN tanh(atanh(rr) - 1.959964 / sqrt(n - 3)) END AS conf_low,
  CASE WHEN ok AND n >= 4 THEN tanh(atanh(rr) + 1.959964 / sqrt(n - 3)) END AS conf_high,
  CASE WHEN ok THEN yb - sxy / sxx * xb END AS intercept, CASE WHEN ok THEN sxy / sxx END AS slope,
  CASE WHEN ok THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se,
  CASE WHEN ok THEN rr * rr END AS r2
FROM f
"""
