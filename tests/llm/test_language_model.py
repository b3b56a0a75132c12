"""Language-model scores against plain counting."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from lemmata.llm import language_model
from lemmata.llm.language_model import document_scores, score_texts


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def plain(rows, train, order, failure):
    counts = [Counter() for _ in range(order)]
    contexts = [Counter() for _ in range(order)]
    for row, text in rows:
        if train(row):
            t = ["\n"] * (order - 1) + tokens(text)
            for i in range(order - 1, len(t)):
                for n in range(order):
                    counts[n][tuple(t[i - n : i + 1])] += 1
                    contexts[n][tuple(t[i - n : i])] += 1
    total, distinct = sum(counts[0].values()), len(counts[0])
    out = []
    for row, text in rows:
        t, base, score, known = ["\n"] * (order - 1) + tokens(text), 0.0, 0.0, 0
        for i in range(order - 1, len(t)):
            chance = (counts[0][(t[i],)] + 1) / (total + distinct + 1)
            base += math.log10(chance)
            known += counts[0][(t[i],)] > 0
            for n in range(1, order):
                if seen := contexts[n][tuple(t[i - n : i])]:
                    chance = (1 - failure) * counts[n][tuple(t[i - n : i + 1])] / seen + failure * chance
            score += math.log10(chance)
        out.append((row, len(t) - order + 1, known, total, base, score))
    return out


def same(got, expected):
    got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_documents_match_plain_counting(spark, request, which, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 18)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 1 << 19)
    data_dir = request.getfixturevalue(which)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    got = document_scores(spark, data_dir).collect()
    assert all(r.held_out == held(r.doc_id) for r in got)
    same(
        [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got],
        plain(rows, lambda i: not held(i), 2, language_model.FAILURE_WEIGHT),
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_small_rows(spark, order):
    rows = [(1, "a b a B"), (2, None), (3, ""), (4, "a b"), (4, "a b"), (None, "c a b"), (7, "x " * 50_000), (9, "b c unknown")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'k' as block", "1 as score", "2 as keys")
    got = score_texts(docs, docs.doc_id < 9, order, 0.4).collect()
    assert {r.block for r in got} == {"k"}
    same(
        [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got],
        plain(rows, lambda i: i is not None and i < 9, order, 0.4),
    )
    assert score_texts(docs.limit(0), docs.doc_id < 9, order).count() == 0

