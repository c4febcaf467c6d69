"""Descriptive statistics and chart data: histograms, box statistics, modes, describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.functions.cleaning import finite_or_null
from quarry.functions.stats import sample_sd
from quarry.operators.quantiles import exact_quantiles


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins from the least to the greatest non-null value.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    Empty bins are kept; with lo = hi every value is in bin 1 and every bound is
    lo; with no values the result is empty.  The bounds are two scalar
    subqueries, so the only work over the rows is one partial aggregate.
    """
    spark: SparkSession = df.sparkSession
    vals = df.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))

    def lower(b: Column) -> Column:
        return lo + (b - F.lit(1)).cast("double") * width

    raw = F.when(width > 0, F.floor((F.col("x") - lo) / width) + F.lit(1)).otherwise(F.lit(1))
    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")
    # Float division can land one bin off at a boundary; correct against the
    # exact bounds that the output reports.
    b1 = F.when((b0 > 1) & (F.col("x") < lower(b0)), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins) & (F.col("x") >= lower(b1 + 1)), b1 + 1).otherwise(b1)
    b3 = F.when(width > 0, b2).otherwise(F.lit(1))
    counts = vals.groupBy(b3.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    out = (spine.join(F.broadcast(counts), "bin", "left")
           .where(lo.isNotNull())
           .select("bin",
                   F.when(width > 0, lower(b)).otherwise(lo).alias("lower"),
                   F.when(width > 0, F.when(b == bins, hi).otherwise(lower(b + 1))).otherwise(lo).alias("upper"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    return out


def box_stats(df: DataFrame, value_col: str) -> DataFrame:
    """Exact interpolated quartiles, whiskers at the last values within 1.5 IQR
    and the number of outliers, as one row."""
    vals = df.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = vals.agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q"))
    qs = q.select("q").scalar()
    q1, q2, q3 = qs[0], qs[1], qs[2]
    iqr = q3 - q1
    lo_f, hi_f = q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr
    x = F.col("x")
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("_min"),
        F.min(F.when(x >= lo_f, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_f, x)).alias("whisker_high"),
        F.count_if((x < lo_f) | (x > hi_f)).alias("n_outliers"),
    ).select("n", q1.alias("q1"), q2.alias("median"), q3.alias("q3"),
             "whisker_low", "whisker_high", "n_outliers")


def modes(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Every value tied for the highest count within each group."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*group_cols)
    return counts.withColumn("_top", F.max("n").over(w)).where(F.col("n") == F.col("_top")).drop("_top")


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def describe(df: DataFrame, columns: Sequence[str], approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """One row per column: count, mean, std, min, p25, p50, p75, max.

    Null, NaN and infinity are skipped.  Quartiles interpolate linearly at
    p * (n - 1) and are exact (``exact_quantiles``); with ``approx`` they come
    from a quantile sketch, which takes one pass fewer.
    """
    clean = df.select(*[(finite_or_null(c) if _is_floating(df, c) else F.col(c)).cast("double").alias(c)
                        for c in columns])
    quartiles = [0.25, 0.5, 0.75]
    exact = {} if approx else exact_quantiles(clean, columns, quartiles)
    aggs = []
    for c in columns:
        q = F.percentile_approx(c, quartiles, accuracy) if approx else F.array(*[F.lit(v) for v in exact[c]]).cast("array<double>")
        aggs.append(F.struct(
            F.count(c).alias("count"), F.avg(c).alias("mean"), sample_sd(c).alias("std"),
            F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max")).alias(c))
    wide = clean.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("s")) for c in columns])).alias("r"))
    s = F.col("r.s")
    return stacked.select(
        F.col("r.column").alias("column"), s["count"].alias("count"), s["mean"].alias("mean"),
        s["std"].alias("std"), s["min"].alias("min"),
        F.when(s["count"] > 0, s["q"][0]).alias("p25"),
        F.when(s["count"] > 0, s["q"][1]).alias("p50"),
        F.when(s["count"] > 0, s["q"][2]).alias("p75"),
        s["max"].alias("max"))


def null_profile(df: DataFrame, missing: dict[str, Column]) -> DataFrame:
    """Missing cells per column in the given order, plus a ``*`` total row.

    ``missing`` maps each column name to its missing-cell predicate.  One
    aggregate computes every count."""
    names = list(missing)
    wide = df.agg(*[F.count_if(missing[c]).alias(c) for c in names])
    rows = wide.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_missing")) for c in names
    ])).alias("pos", "r"))
    per_col = rows.select("pos", "r.column", "r.n_missing")
    total = wide.select(F.lit(len(names)).alias("pos"), F.lit("*").alias("column"),
                        sum((F.col(c).cast("long") for c in names), F.lit(0).cast("long")).alias("n_missing"))
    return per_col.unionByName(total)
