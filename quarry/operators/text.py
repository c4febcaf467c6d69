"""Document-feature tables in long form: term counts, stop-word removal and trimming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens


def term_counts(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, term, n) for every term occurring in a document.  Counting is partially
    aggregated in the task that tokenised the document, so only distinct
    (doc, term) pairs are shuffled."""
    exploded = docs.select(doc_col, F.explode(tokens(text_col)).alias("term"))
    return exploded.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("n"))


def remove_terms(counts: DataFrame, words: Iterable[str]) -> DataFrame:
    """Drops every row whose term is in ``words``.  The word list is a fixed,
    small literal set, evaluated as an IN predicate in the scan stage."""
    return counts.where(~F.col("term").isin(sorted(set(words))))


def trim_terms(counts: DataFrame, min_total: int, min_docs: int, doc_col: str = "doc_id") -> DataFrame:
    """Terms used at least ``min_total`` times in at least ``min_docs`` documents."""
    per_term = counts.groupBy("term").agg(F.sum("n").cast("long").alias("n_total"),
                                          F.count_distinct(doc_col).alias("n_docs"))
    return per_term.where((F.col("n_total") >= min_total) & (F.col("n_docs") >= min_docs))
