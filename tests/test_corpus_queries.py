"""Corpus statistics over current lines against their reference SQL."""

from __future__ import annotations

import pytest

from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck

CASES = [
    ("lemma_frequencies", q.lemma_frequencies, ref.LEMMA_FREQUENCIES_SQL),
    ("top_lemmas_per_language", q.top_lemmas_per_language, ref.TOP_LEMMAS_PER_LANGUAGE_SQL),
    ("lemma_tfidf", q.lemma_tfidf, ref.LEMMA_TFIDF_SQL),
    ("unknown_tokens", q.unknown_tokens, ref.UNKNOWN_TOKENS_SQL),
    ("top_unknown_tokens", q.top_unknown_tokens, ref.TOP_UNKNOWN_TOKENS_SQL),
    ("lexicon_coverage", q.lexicon_coverage, ref.LEXICON_COVERAGE_SQL),
    ("lexicon_coverage_by_batch", q.lexicon_coverage_by_batch, ref.LEXICON_COVERAGE_BY_BATCH_SQL),
    ("lemma_form_usage", q.lemma_form_usage, ref.LEMMA_FORM_USAGE_SQL),
    ("lemma_bigram_counts", q.lemma_bigram_counts, ref.LEMMA_BIGRAM_COUNTS_SQL),
    ("lines_with_equal_lemmas", q.lines_with_equal_lemmas, ref.LINES_WITH_EQUAL_LEMMAS_SQL),
    ("term_collision_losses", q.term_collision_losses, ref.TERM_COLLISION_LOSSES_SQL),
    ("lemma_totals", q.lemma_totals, ref.LEMMA_TOTALS_SQL),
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
def test_daily_coverage_matches_reference_sql_and_adds_up(spark, sf_dir, odd_dir, which):
    from pyspark.sql import functions as F

    data_dir = sf_dir if which == "sf" else odd_dir
    expected = duck(ref.LEXICON_COVERAGE_DAILY_SQL, data_dir)
    expected["day"] = expected["day"].map(lambda d: None if d is None or d != d else str(d.date()))
    actual = q.lexicon_coverage_daily(spark, data_dir)
    assert actual.columns == ["day", "lang", "lines", "word_tokens", "known", "coverage"]
    assert_same_rows(actual.withColumn("day", F.col("day").cast("string")), expected)
    # The days of a language add up to its overall coverage counts.
    overall = {r.lang: (r.lines, r.word_tokens, r.known) for r in q.lexicon_coverage(spark, data_dir).collect()}
    summed = actual.groupBy("lang").agg(F.sum("lines"), F.sum("word_tokens"), F.sum("known")).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in summed} == overall
