"""Request reports and JSON packaging against SQL or a plain-Python statement of the rules."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import duck


@pytest.fixture(scope="module", params=["sf", "odd"])
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _pairs(body):
    return [list(kv) for kv in json.loads(body, object_pairs_hook=list)]


def _utf16(s):
    return s.encode("utf-16-be")


def test_lines_to_json(spark, data_dir):
    lines = duck(ref.LEMMATIZE_LINES_SQL, data_dir)
    lines = lines.astype(object).where(lines.notna(), None)
    expected = {}
    for r in lines.sort_values(["batch_id", "line_no"]).itertuples():
        expected.setdefault(r.batch_id, []).append([str(int(r.line_no)), r.lemmatized])
    actual = q.lines_to_json(spark, data_dir).toPandas()
    assert list(actual.columns) == ["batch_id", "n_lines", "body"]
    assert len(actual) == len(expected)
    for r in actual.itertuples():
        assert _pairs(r.body) == expected[r.batch_id]
        assert r.n_lines == len(expected[r.batch_id])


def test_term_counts_to_json(spark, data_dir):
    rows = duck(ref.CONSOLIDATE_TERM_COUNTS_SQL, data_dir)
    expected = {}
    for r in rows.itertuples():
        expected.setdefault((r.batch_id, r.lang), []).append((r.lemma, int(r.freq)))
    actual = q.term_counts_to_json(spark, data_dir).toPandas()
    assert list(actual.columns) == ["batch_id", "lang", "body"]
    assert len(actual) == len(expected)
    for r in actual.itertuples():
        want = [[k, v] for k, v in sorted(expected[(r.batch_id, r.lang)], key=lambda kv: _utf16(kv[0]))]
        assert _pairs(r.body) == want
