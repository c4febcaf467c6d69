"""Shared helpers of the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Buckets into which the rows of one key are dealt before they are numbered.
BUCKETS = 256


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: lost executors cost a reread, not a recomputation, and
    several readers share one computation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, stretch: Column | None = None) -> DataFrame:
    """``df`` with ``out``: the rows of each key numbered from 0 without gaps.

    The rows of a key are dealt over buckets by a hash of the ``order`` columns,
    counted, and numbered inside each bucket from where the previous bucket ends.
    A key with most of the rows therefore never meets in one task.  Rows that are
    equal in all ``order`` columns may swap numbers.

    The numbers follow ``order`` only inside a bucket.  With ``stretch``, a number that never falls
    along ``order``, its values are the buckets and all numbers of a key follow ``order``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(BUCKETS)).cast("int") if stretch is None else stretch
    dealt = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_b"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    same = F.col("_bucket") == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (dealt.withColumn("_inside", inside).join(starts, same)
            .withColumn(out, F.col("_start") + F.col("_inside") - 1)
            .select(*df.columns, out))
