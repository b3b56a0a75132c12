"""Approximate statistics and the review sample against exact values."""

from __future__ import annotations

import numpy as np
import pytest

from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import duck


@pytest.fixture(scope="module", params=["sf", "odd"])
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _exact_freq(data_dir):
    return duck(ref.LEMMA_FREQUENCIES_SQL, data_dir)


def test_approx_distinct_lemmas_within_five_percent(spark, data_dir):
    exact = _exact_freq(data_dir).groupby("lang", dropna=False).size()
    est = q.approx_distinct_lemmas(spark, data_dir).toPandas().set_index("lang")["distinct_est"]
    assert set(est.index) == set(exact.index)
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.05 * n


def test_approx_heavy_lemmas_bounds(spark, data_dir):
    freq = _exact_freq(data_dir)
    totals = freq.groupby("lang")["occurrences"].sum()
    got = q.approx_heavy_lemmas(spark, data_dir).toPandas()
    got_keys = {(r.lang, r.lemma): r.occurrences_est for r in got.itertuples()}
    for r in freq.itertuples():
        t = totals[r.lang]
        key = (r.lang, r.lemma)
        if r.occurrences >= 0.01 * t:
            assert key in got_keys
        if r.occurrences < 0.009 * t:
            assert key not in got_keys
        if key in got_keys:
            assert abs(got_keys[key] - r.occurrences) <= 0.001 * t


def _population(data_dir):
    sql = ref.with_ctes(
        ref.INSTALLED_CTE, ref.CURRENT_CTE, ref.CURRENT_TOKENS_CTE, ref.LEMMATIZED_CTE,
        body=f"""SELECT model_lang AS lang, batch_id, line_key, text, lemmatized,
                 len(regexp_extract_all(text, {ref.TOKEN_PATTERN_SQL}, 0)) AS n
                 FROM lemmatized WHERE error IS NULL""",
    )
    return duck(sql, data_dir)


def test_approx_line_length_quantiles_rank_bounds(spark, data_dir):
    pop = _population(data_dir)
    pop = pop[pop.text.notna()]
    got = q.approx_line_length_quantiles(spark, data_dir).toPandas()
    assert len(got) == pop.lang.nunique(dropna=False)
    for r in got.itertuples():
        counts = np.sort(pop[pop.lang.isna()].n.values if r.lang is None else pop[pop.lang == r.lang].n.values)
        n = len(counts)
        for qv, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(counts == val)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - qv * n)) <= max(0.01 * n, 1)


def test_sample_lines_for_review(spark, data_dir):
    pop = _population(data_dir)
    got = q.sample_lines_for_review(spark, data_dir).toPandas()
    again = q.sample_lines_for_review(spark, data_dir).toPandas()
    assert sorted(zip(got.batch_id, got.line_key)) == sorted(zip(again.batch_id, again.line_key))
    assert not got.duplicated(["batch_id", "line_key"]).any()
    sizes = pop.groupby("lang", dropna=False).size()
    for lang, n in sizes.items():
        mine = got[got.lang.isna()] if lang is None or lang != lang else got[got.lang == lang]
        assert len(mine) == min(100, n)
    merged = got.merge(pop, on=["batch_id", "line_key"], suffixes=("", "_p"))
    assert len(merged) == len(got)
    assert (merged.text.fillna("\0") == merged.text_p.fillna("\0")).all()
    assert (merged.lemmatized.fillna("\0") == merged.lemmatized_p.fillna("\0")).all()
