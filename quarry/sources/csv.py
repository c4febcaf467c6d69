"""Headed CSV export and import that round-trips values exactly.

Nulls are written as empty unquoted fields and empty strings as ``""``, so the
two stay distinct; quotes are doubled (RFC 4180); NaN and infinities use
Spark's spellings; reading uses the declared schema and allows quoted line
breaks.  Large exports are written as a folder of part files by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _reader(spark).schema(schema).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed file as text, under the file's own headers.  Spark names a column
    without a header ``_c`` and its position; such names become blank again."""
    raw = _reader(spark).csv(path)
    return raw.toDF(*["" if name == f"_c{i}" else name for i, name in enumerate(raw.columns)])


def _reader(spark: SparkSession) -> DataFrameReader:
    # An unquoted empty field is null; a quoted one ("") is the empty string.
    options = _OPTIONS | {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.options(**options)
