"""Exact de-duplication of texts that is safe for very large groups of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import text_of

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty.  Copies are combined in three steps, each of which groups by the whole
    text and not only by its digest: inside every task, inside every (digest, salt)
    group, and over the salts.  A group of copies thus reaches the last step as at
    most ``salts`` rows, however large it is.

    Returns ``id, keep_id, group_size, kept, text_sha256``.  The row with the largest
    id stays.  If several rows of a group share that id, exactly one of them is kept.
    A null id stays only where a group has no other.  An empty table gives an empty
    result, and other columns of ``docs`` are ignored."""
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), ascii_lower(text_of(text_col)).alias("_text"))
    rows = rows.withColumn("_digest", F.sha2("_text", 256))
    salted = (rows.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(salts)))
              .groupBy("_digest", "_salt", "_text").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")))
    groups = (salted.groupBy("_digest", "_text").agg(F.max("_keep").alias("keep_id"), F.sum("_n").alias("group_size"))
              .select(F.col("_digest").alias("_d"), F.xxhash64("_text").alias("_c"), "keep_id", "group_size"))
    # Rows that share id and text are interchangeable, so they travel as one row and a count.
    members = (rows.select("_id", "_digest", F.xxhash64("_text").alias("_check"))
               .groupBy("_id", "_digest", "_check").agg(F.count(F.lit(1)).alias("_copies")))
    joined = members.join(groups, (F.col("_digest") == F.col("_d")) & (F.col("_check") == F.col("_c")))
    return (joined.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
                    F.col("_digest").alias("text_sha256")))
