"""Speech corpus jobs: corpus ingestion, term counts and the trade dictionary.

Tokenising and dictionary counting run per document in the scan stage; the
only shuffles carry distinct (document, term) pairs or per-document counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import SNOWBALL_ENGLISH_STOPWORDS, count_in, tokens
from quarry.operators.text import remove_terms, term_counts, trim_terms
from quarry.operators.timeseries import periods_between
from quarry.session import output_path
from quarry.sources.corpus import bad_names, corpus, read_text_files
from quarry.sources.tables import read_table
from quarry.sources.writers import write_table

# The trade dictionary: whole lower-cased tokens counted as trade mentions.
TRADE_DICTIONARY = ["trade", "economic", "economy", "development"]
# Extra words removed with the stop words.
EXTRA_STOPWORDS = ["will", "the", "a", "an"]


def _speeches(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "speeches")


def speech_corpus_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _speeches(spark, tables_dir)
    write_table(bad_names(files), output_path(spark, "speech_corpus_load", tables_dir, "quarantine"))
    return write_table(corpus(files), output_path(spark, "speech_corpus_load", tables_dir, "corpus"))


def speech_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """The speech corpus from a folder of text files, one per speech, written as a table.

    Files whose name does not parse go to a quarantine table."""
    files = read_text_files(spark, folder)
    write_table(bad_names(files), output_path(spark, "speech_files_load", folder, "quarantine"))
    return write_table(corpus(files), output_path(spark, "speech_files_load", folder, "corpus"))


def speech_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_counts(corpus(_speeches(spark, tables_dir)))


def speech_terms_no_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = term_counts(corpus(_speeches(spark, tables_dir)))
    return remove_terms(counts, SNOWBALL_ENGLISH_STOPWORDS + EXTRA_STOPWORDS)


def speech_trim_terms(spark: SparkSession, tables_dir: str, min_total: int = 20,
                      min_docs: int = 10) -> DataFrame:
    return trim_terms(speech_terms_no_stopwords(spark, tables_dir), min_total, min_docs)


def dictionary_counts(docs: DataFrame) -> DataFrame:
    """Per document: trade-dictionary hits, with country, session and year."""
    return docs.select("doc_id", "country", "session", "year",
                       count_in(tokens("text"), TRADE_DICTIONARY).alias("trade_mentions"))


def speech_dictionary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary_counts(corpus(_speeches(spark, tables_dir)))


def trade_mentions_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country x year grid of summed mentions, null where a country has no speech."""
    counts = dictionary_counts(corpus(_speeches(spark, tables_dir)))
    per_cell = counts.groupBy("country", "year").agg(F.sum("trade_mentions").cast("long").alias("trade_mentions"))
    years = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = periods_between(counts, ["country"], "year", years.select("lo").scalar(), years.select("hi").scalar())
    return grid.join(per_cell, ["country", "year"], "left").select("country", "year", "trade_mentions")


# DuckDB statements of the corpus jobs, over a view named speeches.
_DOCS_SQL = r"""(SELECT file_name AS doc_id,
    upper(regexp_extract(file_name, '^(\p{L}+)_([0-9]+)_([0-9]+)\.txt$', 1)) AS country,
    CAST(regexp_extract(file_name, '^(\p{L}+)_([0-9]+)_([0-9]+)\.txt$', 2) AS INTEGER) AS session,
    CAST(regexp_extract(file_name, '^(\p{L}+)_([0-9]+)_([0-9]+)\.txt$', 3) AS INTEGER) AS year, text
  FROM speeches WHERE regexp_matches(file_name, '^(\p{L}+)_([0-9]+)_([0-9]+)\.txt$'))"""
_TOKENS_SQL = r"""(SELECT doc_id, lower(unnest(regexp_extract_all(text, '\p{L}+(?:-\p{L}+)*'))) AS term
  FROM """ + _DOCS_SQL + ")"

SPEECH_CORPUS_LOAD_SQL = "SELECT *, CAST(length(text) AS BIGINT) AS n_chars FROM " + _DOCS_SQL

SPEECH_TERM_COUNTS_SQL = "SELECT doc_id, term, count(*) AS n FROM " + _TOKENS_SQL + " GROUP BY 1, 2"

SPEECH_DICTIONARY_COUNTS_SQL = """
SELECT d.doc_id, d.country, d.session, d.year, coalesce(h.n, 0) AS trade_mentions FROM """ + _DOCS_SQL + """ d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM """ + _TOKENS_SQL + """
           WHERE term IN ('trade', 'economic', 'economy', 'development') GROUP BY 1) h USING (doc_id)
"""
