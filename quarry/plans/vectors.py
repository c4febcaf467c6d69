"""Stored vectors: per-vector and per-position reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.arrays import position_means, row_reductions, standardized_positions
from quarry.sources.tables import read_table


def vector_row_reductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_reductions(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def vector_column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_means(read_table(spark, tables_dir, "embeddings"), "embedding")


def vector_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector centred and scaled by position, so that positions can be compared."""
    return standardized_positions(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


# DuckDB statement of the per-position means, over a view named embeddings.
VECTOR_COLUMN_MEANS_SQL = """
WITH e AS (SELECT CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS position,
                  CAST(unnest(embedding) AS DOUBLE) AS x FROM embeddings)
SELECT position, count(x) AS n, avg(x) AS mean, sum(x) AS total FROM e GROUP BY position
UNION ALL SELECT -1, count(x), avg(x), sum(x) FROM e
"""

# DuckDB statement of the per-vector reductions except the sorted array.
VECTOR_ROW_REDUCTIONS_SQL = """
SELECT vec_id, CASE WHEN len(embedding) > 0 THEN CAST(len(embedding) AS INTEGER) END AS n_elements,
  CASE WHEN len(embedding) > 0 THEN list_sum(list_transform(embedding, lambda x: x::DOUBLE)) END AS total,
  CASE WHEN len(embedding) > 0 THEN list_sum(list_transform(embedding, lambda x: x::DOUBLE)) / len(embedding) END AS mean,
  list_median(list_transform(embedding, lambda x: x::DOUBLE)) AS median
FROM embeddings
"""
