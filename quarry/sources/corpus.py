"""Speech corpus: one document per speech file, metadata parsed from the file name.

A file name ``<CODE>_<session>_<year>.txt`` gives country (upper-cased code),
session and year.  Names that do not end in lower-case ``.txt`` or do not have
exactly those three fields go to a quarantine with reason ``bad_name``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_PATTERN = r"^(\p{L}+)_([0-9]+)_([0-9]+)\.txt$"


def parse_speech_names(files: DataFrame, name_col: str = "file_name", text_col: str = "text") -> DataFrame:
    """Adds doc_id, country, session, year and a ``parsed`` flag to (file_name, text) rows."""
    name = F.col(name_col)
    ok = name.rlike(NAME_PATTERN)

    def field(i: int):
        return F.regexp_extract(name, NAME_PATTERN, i)

    return files.select(
        name.alias("doc_id"),
        F.when(ok, F.upper(field(1))).alias("country"),
        F.when(ok, field(2).try_cast("int")).alias("session"),
        F.when(ok, field(3).try_cast("int")).alias("year"),
        F.col(text_col).alias("text"),
        (ok & field(2).try_cast("int").isNotNull() & field(3).try_cast("int").isNotNull()).alias("parsed"))


def corpus(files: DataFrame) -> DataFrame:
    parsed = parse_speech_names(files)
    return parsed.where("parsed").select("doc_id", "country", "session", "year", "text",
                                         F.char_length("text").cast("long").alias("n_chars"))


def bad_names(files: DataFrame) -> DataFrame:
    parsed = parse_speech_names(files)
    return parsed.where(~F.col("parsed")).select(F.col("doc_id").alias("file_name"),
                                                 F.lit("bad_name").alias("reason"))


def read_text_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """(file_name, text) of all files in a folder, one row per file, as a batch or a stream of new files.

    Texts come back byte by byte, byte-order marks and line ends included.  Spark's readers pass over
    empty files, so a batch adds them from the folder's listing; a stream leaves them out.  Names that
    start with ``.`` or ``_`` are hidden files and are not read."""
    reader = spark.readStream.schema("path string, modificationTime timestamp, length long, content binary") if stream else spark.read
    files = reader.format("binaryFile").load(folder)
    filled = files.select(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
                          F.col("content").cast("string").alias("text"))
    if stream:
        return filled
    system, path = _file_system(folder)
    empty = [(f.base_name, "") for f in system.get_file_info(FileSelector(path)) if f.is_file and f.size == 0 and f.base_name[0] not in "._"]
    return filled.unionByName(spark.createDataFrame(empty, filled.schema)) if empty else filled


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)


def is_file_name(name: Column) -> Column:
    """Whether a text can name a file."""
    return name.isNotNull() & ~name.isin("", ".", "..") & ~name.contains("/") & ~name.contains("\0") & (F.octet_length(name) <= 255)


def write_text_files(files: DataFrame, folder: str) -> int:
    """Writes each (file_name, text) row as a file of its own and returns how many there are.

    Rows whose name can't name a file are left out.  A repeated task writes the same files again."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_output_stream(f"{path}/{name}") as out:
                    out.write((text or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["n"])

    named = files.where(is_file_name(F.col("file_name"))).select("file_name", "text")
    return named.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0
