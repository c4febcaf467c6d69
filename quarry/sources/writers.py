"""Writing job outputs as Parquet tables and reading them back.

A job writes its result, then returns a DataFrame over the written files.  The
write cuts the lineage (a lost executor re-reads files instead of recomputing
the whole job) and overwriting one fixed location makes reruns idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
