"""Reductions over array columns with higher-order functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_double_array(c: Column) -> Column:
    return F.transform(c, lambda x: x.cast("double"))


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def array_median(sorted_arr: Column) -> Column:
    """Middle element of a sorted array, or the mean of the two middle ones."""
    n = F.size(sorted_arr)
    mid = F.floor(n / 2).cast("int")
    odd = F.get(sorted_arr, mid)
    even = (F.get(sorted_arr, mid - 1) + F.get(sorted_arr, mid)) / 2
    return F.when(n > 0, F.when(n % 2 == 1, odd).otherwise(even))


def row_reductions(df: DataFrame, key: str, arr_col: str) -> DataFrame:
    """Per row: length, sum, mean, median and the ascending-sorted elements."""
    arr = as_double_array(F.col(arr_col))
    s = F.array_sort(arr)
    n = F.size(F.col(arr_col))
    total = array_sum(arr)
    nonempty = n > 0
    return df.select(
        key,
        F.when(nonempty, n).alias("n_elements"),
        F.when(nonempty, total).alias("total"),
        F.when(nonempty, total / n).alias("mean"),
        array_median(s).alias("median"),
        F.coalesce(s, F.array().cast("array<double>")).alias("sorted"))


def position_means(df: DataFrame, arr_col: str) -> DataFrame:
    """Per 0-based position: vectors having it, mean and total; position -1 covers
    all elements together (n = number of elements)."""
    exploded = df.select(F.posexplode(as_double_array(F.col(arr_col))).alias("position", "x"))
    per_pos = exploded.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.sum("x").alias("total"))
    overall = exploded.agg(F.lit(-1).alias("position"), F.count("x").alias("n"),
                           F.avg("x").alias("mean"), F.sum("x").alias("total"))
    return per_pos.unionByName(overall)


def standardized_positions(df: DataFrame, key: str, arr_col: str, out: str = "scaled") -> DataFrame:
    """``key`` and the vector with each element centred and scaled by its position's mean and sample deviation.

    Null and non-finite elements count nowhere and become null, as do all elements of a
    position whose finite ones are equal."""
    arr = F.transform(as_double_array(F.col(arr_col)), lambda x: F.when(F.abs(x) < float("inf"), x))
    stats = df.select(F.posexplode(arr).alias("position", "x")).groupBy("position").agg(
        F.avg("x").alias("mean"), F.when(F.min("x") < F.max("x"), F.stddev_samp("x")).alias("sd"))
    # One row with an entry per position; positions have no gaps, so the index is the position.
    row = stats.agg(F.sort_array(F.collect_list(F.struct("position", "mean", "sd"))).alias("_stats"))

    def scale(x: Column, i: Column) -> Column:
        at = F.get(F.col("_stats"), i)
        return (x - at["mean"]) / at["sd"]
    return df.crossJoin(F.broadcast(row)).select(key, F.transform(arr, scale).alias(out))
