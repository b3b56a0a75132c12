"""Benchmark passages in documents, against a plain search of word lists."""

from __future__ import annotations

import hashlib
import re

import pytest

from lemmata.llm.decontamination import contaminated_documents, find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=10):
    index = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            index.setdefault(tuple(w[i : i + size]), set()).add(item)
    sizes = {len(k) for k in index}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in index:
                    hit |= set(range(i, i + n))
                    found |= index[tuple(w[i : i + n])]
        ids = ",".join(sorted(str(x) for x in found if x is not None))
        out.append((doc, len(w), len(hit), len({x for x in found if x is not None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tables_match_a_plain_search(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    got = sorted(map(tuple, contaminated_documents(spark, data_dir).collect()), key=repr)
    assert got == plain(docs, items)
    assert any(r[5] for r in got) and not all(r[5] for r in got)


# Made-up passages for the test.
ITEMS = [("a", "One two THREE, four five"), ("b", "é x"), ("c", "???"), ("d", None), ("e", ""), (None, "nine ten"), ("f", "two three four six"), ("a", "One two THREE, four five")]
DOCS = [
    (1, "say: one Two three four-five. end", 7), (2, None, 7), (3, "", 7), (4, "É x é X", 7), (5, "nothing here", None),
    (None, "nine  ten", 7), (7, "one two three four six", 7), (7, "one two three four six", 7), (8, "w " * 30_000 + "two three four", 7),
]


@pytest.mark.parametrize("max_windows", [500_000, 3])
def test_small_rows_in_one_or_several_parts(spark, max_windows):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, matches int")
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = find_passages(docs, bench, size=3, max_windows=max_windows).collect()
    got = sorted(
        ((r.doc_id, r.matches.n_words, sum(s.end - s.begin for s in r.matches.spans), len(r.matches["items"])) for r in rows), key=repr
    )
    assert got == [x[:4] for x in plain([d[:2] for d in DOCS], ITEMS, 3)]


def test_spans_are_cut_and_documents_dropped(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, matches int")
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    cut = remove_passages(docs, bench, size=3)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == "say: . end" and texts[2] is None and texts[3] == "" and texts[5] == "nothing here" and texts[7] == ""
    left = sorted(str(r.doc_id) for r in remove_passages(docs, bench, size=3, whole_documents=True).collect())
    assert left == ["2", "3", "5"]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string, matches int")
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert find_passages(docs.limit(0), bench).count() == 0
    assert all(not r.matches.spans for r in find_passages(docs, bench.limit(0)).collect())
