"""Licence names and notices against plain word lists."""

from __future__ import annotations

import re

import pytest

from lemmata.llm.license_scan import NOTICES, PHRASES, find_notices, license_labels

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.split()] for i in range(len(w)) if w[i : i + len(p)] == p]
    at = [i for i, _ in hits]
    return len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_names_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = sorted(((r.doc_id, *plain(r.text)) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()), key=repr)
    rows = license_labels(spark, data_dir).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_notices_are_found_where_they_stand(spark):
    # Made-up texts for the test.
    rows = [(i, f"Some words, first. {n.text.upper()}! And more", n.label, 3) for i, n in enumerate(NOTICES)]
    rows += [(90, None, None, 0), (91, "", None, 0), (92, "free software and license of the public", None, 0), (93, "license " * 20_000, None, 0)]
    rows += [(94, "Granted: hereby granted, free of charge, to any one", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label string, notices int")
    for r in find_notices(docs).collect():
        if r.label is None:
            assert r.notices == []
        else:
            assert (r.label, 3, 1.0) in [tuple(x) for x in r.notices]
    assert find_notices(docs.limit(0)).count() == 0
