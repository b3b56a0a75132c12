"""The keyed lemmatization queries against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck

CASES = [
    ("tokenize", q.tokenize_records, ref.TOKENIZE_SQL),
    ("resolve_language", q.resolve_language_records, ref.RESOLVE_LANGUAGE_SQL),
    ("lookup_lemmas", q.lookup_lemmas_records, ref.LOOKUP_LEMMAS_SQL),
    ("lemma_array", q.lemma_array_records, ref.LEMMA_ARRAY_SQL),
    ("explode_lemmas", q.explode_lemmas_current, ref.EXPLODE_LEMMAS_SQL),
    ("lemmatize_text_records", q.lemmatize_text_records, ref.LEMMATIZE_TEXT_RECORDS_SQL),
    ("lemmatize_lines", q.lemmatize_lines, ref.LEMMATIZE_LINES_SQL),
    ("install_lexicon", q.install_lexicon, ref.INSTALL_LEXICON_SQL),
    ("refresh_lexicon", q.refresh_lexicon, ref.REFRESH_LEXICON_SQL),
    ("consolidate_term_counts", q.consolidate_term_counts_query, ref.CONSOLIDATE_TERM_COUNTS_SQL),
    ("consolidate_term_counts_sum", q.consolidate_term_counts_sum, ref.CONSOLIDATE_TERM_COUNTS_SUM_SQL),
    ("consolidate_ngram_counts", q.consolidate_ngram_counts_query, ref.CONSOLIDATE_NGRAM_COUNTS_SQL),
    ("consolidate_ngram_counts_sum", q.consolidate_ngram_counts_sum, ref.CONSOLIDATE_NGRAM_COUNTS_SUM_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_query_matches_reference_sql(spark, sf_dir, odd_dir, name, query, sql, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    expected = duck(sql, data_dir)
    actual = query(spark, data_dir)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_summed_consolidation_keeps_each_table_total(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    first = duck(ref.CONSOLIDATE_TERM_COUNTS_SQL, data_dir)
    want = first.groupby(["batch_id", "lang"], dropna=False)["total"].sum()
    got = q.consolidate_term_counts_sum(spark, data_dir).groupBy("batch_id", "lang").sum("freq").collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: int(v) for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_summed_ngram_consolidation_keeps_each_table_total(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    first = duck(ref.CONSOLIDATE_NGRAM_COUNTS_SQL, data_dir)
    want = first.groupby(["batch_id", "lang"], dropna=False)["total"].sum()
    got = q.consolidate_ngram_counts_sum(spark, data_dir).groupBy("batch_id", "lang").sum("freq").collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: int(v) for k, v in want.items()}
