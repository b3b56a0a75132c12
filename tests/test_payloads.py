"""Request validation, parsing and replies against a plain-Python model of the rules."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck
from tests.payload_model import judged_requests


@pytest.fixture(scope="module", params=["sf", "odd"])
def data_dir(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def judged(data_dir):
    requests = pd.read_parquet(os.path.join(data_dir, "lemma_requests.parquet"))
    pairs = duck("WITH " + ref.INSTALLED_CTE.strip() + " SELECT * FROM installed_pairs", data_dir)
    known = {(m, lang) for m, lang in pairs.itertuples(index=False)}
    return judged_requests(requests, known)


def test_validate_payloads(spark, data_dir, judged):
    expected = judged[["request_id", "route", "error"]]
    assert_same_rows(q.validate_payloads(spark, data_dir), expected)


def _pairs(body):
    return None if body is None else json.loads(body, object_pairs_hook=list)


@pytest.mark.parametrize("route", ["lines", "multiset"])
def test_serve_requests(spark, data_dir, judged, route):
    actual = (q.serve_lines_requests if route == "lines" else q.serve_multiset_requests)(spark, data_dir).toPandas()
    assert list(actual.columns) == ["request_id", "lang", "error", "response"]
    mine = judged[judged.route == route]
    assert sorted(actual.request_id) == sorted(mine.request_id)
    got = {r.request_id: r for r in actual.itertuples()}
    for r in mine.itertuples():
        a = got[r.request_id]
        assert (a.error if isinstance(a.error, str) else None) == r.error
        if r.error is not None:
            assert a.response is None
        else:
            pairs = _pairs(a.response)
            if route == "lines":
                assert [k for k, _ in pairs] == [str(i) for i in range(len(r.items))]
            elif r.lang is None:
                assert sorted(pairs) == sorted((t, f) for t, f in r.items)
