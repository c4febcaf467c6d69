"""Regular period series: spines, gap filling, previous values, shares and changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import pct_change


def period_spine(spark: SparkSession, groups: Sequence[str], group_col: str,
                 period_col: str, lo: int, hi: int, step: int = 1) -> DataFrame:
    """Every (group, period) for periods lo..hi inclusive; its size is fixed by the
    arguments, so it is safe to broadcast."""
    base = spark.createDataFrame([(g,) for g in groups], f"{group_col} string")
    return base.select(group_col, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))).alias(period_col))


def periods_between(df: DataFrame, keys: Sequence[str], period_col: str,
                    lo: Column, hi: Column) -> DataFrame:
    """Each distinct key of ``df`` paired with every period from ``lo`` to ``hi``
    (scalar columns), generated per key rather than by a cross join."""
    return (df.select(*keys).distinct()
              .select(*keys, F.explode(F.sequence(lo, hi)).alias(period_col)))


def with_previous(df: DataFrame, partition: Sequence[str], order: str,
                  columns: Sequence[str], suffix: str = "_prev") -> DataFrame:
    """Adds the previous row's value of each column within a partition."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumns({c + suffix: F.lag(c).over(w) for c in columns})


def with_pct_change(df: DataFrame, partition: Sequence[str], order: str,
                    columns: dict[str, str]) -> DataFrame:
    """For each ``value_col -> out_col``: 100 * (x - previous) / previous."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumns({out: pct_change(F.col(c), F.lag(c).over(w)) for c, out in columns.items()})


def rounded_bins(values: DataFrame, group_col: str, value_col: str, width: int,
                 lo: float, hi: float) -> DataFrame:
    """Rounds half-to-even, keeps lo <= v <= hi and bins into right-closed bins of
    ``width`` centred on multiples of ``width``: (c - w/2, c + w/2]."""
    v = F.bround(F.col(value_col), 0)
    kept = values.where(F.col(value_col).isNotNull()).select(group_col, v.cast("int").alias("v")) \
                 .where((F.col("v") >= lo) & (F.col("v") <= hi))
    center = (F.lit(width) * F.ceil(F.col("v") / F.lit(float(width)) - F.lit(0.5))).cast("int")
    return kept.groupBy(group_col, center.alias("bin_center")).agg(F.count(F.lit(1)).alias("n"))
