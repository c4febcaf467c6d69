import collections

import pytest
import regex

from quarry.functions.text import SNOWBALL_ENGLISH_STOPWORDS
from quarry.plans import panel, speeches
from tests.oracle import assert_same

CASES = [
    (speeches.speech_corpus_load, speeches.SPEECH_CORPUS_LOAD_SQL),
    (speeches.speech_term_counts, speeches.SPEECH_TERM_COUNTS_SQL),
    (speeches.speech_dictionary_counts, speeches.SPEECH_DICTIONARY_COUNTS_SQL),
    (panel.country_panel_load, panel.COUNTRY_PANEL_LOAD_SQL),
    (panel.model_table, panel.MODEL_TABLE_SQL),
    (panel.panel_summary_table, panel.PANEL_SUMMARY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def _python_counts(text):
    return collections.Counter(t.lower() for t in regex.findall(r"\p{L}+(?:-\p{L}+)*", text))


def test_term_counts_against_python(spark, data_root):
    root = f"{data_root}/odd"
    files = spark.read.parquet(f"{root}/speeches.parquet").toPandas()
    got = speeches.speech_terms_no_stopwords(spark, root).toPandas()
    got = {(r.doc_id, r.term): r.n for r in got.itertuples()}
    stop = set(SNOWBALL_ENGLISH_STOPWORDS) | {"will", "the", "a", "an"}
    want = {}
    for r in files.itertuples():
        if not regex.match(r"^\p{L}+_[0-9]+_[0-9]+\.txt$", r.file_name):
            continue
        for term, n in _python_counts(r.text).items():
            if term not in stop:
                want[(r.file_name, term)] = n
    assert got == want


def test_dictionary_whole_tokens(spark):
    # Made-up speech for the test.
    docs = spark.createDataFrame([("ABC_50_1995.txt", "﻿Trade, ECONOMY; traders economies trade-related\r\n"
                                   "Development économie 12development")], "file_name string, text string")
    from quarry.sources.corpus import corpus
    row = speeches.dictionary_counts(corpus(docs)).first()
    assert (row.country, row.session, row.year, row.trade_mentions) == ("ABC", 50, 1995, 4)


def test_trim_terms_thresholds(spark, data_root):
    root = f"{data_root}/sf0.01"
    counts = speeches.speech_terms_no_stopwords(spark, root).toPandas()
    per = counts.groupby("term").agg(n_total=("n", "sum"), n_docs=("doc_id", "nunique"))
    want = set(per[(per.n_total >= 20) & (per.n_docs >= 10)].index)
    got = {r.term for r in speeches.speech_trim_terms(spark, root).collect()}
    assert got == want


def test_corr_matrix_laws(spark, data_root):
    rows = panel.panel_corr_matrix(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 225
    r = {(x.var_a, x.var_b): x.r for x in rows}
    for (a, b), v in r.items():
        assert v == r[(b, a)]
        if v is not None:
            assert -1 <= v <= 1
            if a == b:
                assert v == 1.0


def test_standardize_laws(spark, data_root):
    import numpy as np
    out = panel.panel_standardize(spark, f"{data_root}/sf0.1").toPandas()
    for v, g in out.groupby("variable"):
        z = g.z.dropna()
        if len(z) > 2:
            assert abs(z.mean()) < 1e-9 and abs(np.std(z, ddof=1) - 1) < 1e-9
