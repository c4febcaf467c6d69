"""Starting file streams and running stream queries to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Stream of one table in ``folder``, oldest files first, with the table's declared schema.
    The table is all files named ``<table>*.parquet`` and all files in folders of such a name."""
    reader = (spark.readStream.schema(schema or SCHEMAS[table])
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def run_available(query_builder) -> None:
    """Start a ``DataStreamWriter`` with an available-now trigger and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def complete_table_writer(path: str):
    """foreachBatch function writing a complete-mode result as the table at ``path``.
    Replaying a batch after a failure rewrites the same table, so it is idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write
