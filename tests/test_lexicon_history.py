"""Texts lemmatized with the lexicon as it stood when they arrived."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from lemmata.operators.lemmatize import lemmatize_rows
from lemmata.plans.queries import lemmatize_as_of_submission
from lemmata.sources.lexicon import LexiconHistory, lexicon_history
from tests.plain_model import lemmatized, refreshed, table_rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_equals_a_lexicon_made_for_each_time(spark, request, which):
    data_dir = request.getfixturevalue(which)
    imports = sorted(table_rows(data_dir, "lexicon_imports"), key=lambda r: r["imported_at"])
    times = sorted({r["imported_at"] for r in imports})
    expected, lexicon, known_until = Counter(), {}, -1
    for r in sorted(table_rows(data_dir, "text_records"), key=lambda r: r["submitted_at"]):
        reached = sum(t <= r["submitted_at"] for t in times)
        if reached != known_until:
            known_until, lexicon = reached, refreshed(i for i in imports if i["imported_at"] <= r["submitted_at"])
        expected[r["batch_id"], r["line_key"], r["submitted_at"], *lemmatized(r["text"], r["lang"], lexicon)] += 1
    query = lemmatize_as_of_submission(spark, data_dir).selectExpr(
        "batch_id", "line_key", "unix_micros(submitted_at)", "lemmatized", "error"
    )
    assert Counter(map(tuple, query.collect())) == expected


def test_validity_of_each_delivery(spark):
    def day(n):
        return datetime.datetime(2026, 1, n)

    # Made-up deliveries: a revision, two lemmas at one time, a line without a lemma, a language delivered late.
    deliveries = [
        ("lemma", "de", "Hunde", "Hun", "a", day(2)), ("lemma", "de", "Hunde", "Hund", "b", day(4)),
        ("lemma", "de", "Hunde", "Hundi", "c", day(4)), ("lemma", "de", "Hunde", None, "d", day(5)), ("lemma", "fr", "chats", "chat", "e", day(6)),
    ]
    imports = spark.createDataFrame(deliveries, "model string, lang string, form string, lemma string, file_name string, imported_at timestamp")
    texts = spark.createDataFrame(
        [(n, lang, text, day(n)) for n in range(1, 8) for lang, text in (("de", "Hunde"), ("fr", "chats"))],
        "day int, lang string, text string, sent timestamp",
    )
    out = lemmatize_rows(texts, LexiconHistory(lexicon_history(imports)), keys=["day", "lang"], carry=["sent"], at="sent")
    rows = {(r.lang, r.day): r.lemmatized or r.error for r in out.collect()}
    assert [rows["de", n] for n in range(1, 8)] == ["unknown_lang", "Hun", "Hun", "Hund", "Hund", "Hund", "Hund"]
    assert [rows["fr", n] for n in range(1, 8)] == ["unknown_lang"] * 5 + ["chat"] * 2
