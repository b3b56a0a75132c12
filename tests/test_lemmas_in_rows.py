"""Texts are lemmatized within their rows, and only repeated keys are compared."""

from __future__ import annotations

import pytest

from lemmata.operators.lemmatize import current_records, lemmatize_rows
from lemmata.sources.lexicon import Lexicon

ENTRIES = [("lemma_antbnc", "en", "cats", "cat"), ("lemma_antbnc", "en", "dogs", "dog"), ("lemma", "de", "cats", "Katze")]
LINES = [(1, "en", "cats see dogs"), (2, "de", "cats"), (3, "en", ""), (4, None, "cats"), (5, "xx", "cats"), (6, "en", None), (7, "en", "cats see cat")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sample_lines(spark):
    return spark.createDataFrame(LINES, "id long, lang string, text string")


def sample_lexicon(spark, **kw):
    return Lexicon(spark.createDataFrame(ENTRIES, "model string, lang string, form string, lemma string"), **kw)


@pytest.mark.parametrize("limit", [1000, 0])
def test_lemmas_are_the_same_within_rows_and_by_a_join(spark, limit):
    out = lemmatize_rows(sample_lines(spark), sample_lexicon(spark, max_broadcast_rows=limit), keys=["id"]).collect()
    assert {r.id: (r.lemmas, r.lemmatized, r.error) for r in out} == {
        1: (["cat", "see", "dog"], "cat see dog", None),
        2: (["Katze"], "Katze", None),
        3: ([], "", None),
        4: (None, "cats", None),
        5: (None, None, "unknown_lang"),
        6: (None, None, None),
        7: (["cat", "see", "cat"], "cat see cat", None),
    }


def test_texts_are_neither_taken_apart_nor_given_the_lexicon(spark):
    out = lemmatize_rows(sample_lines(spark), sample_lexicon(spark), keys=["id"])
    for columns in (["lemmas"], ["lemmatized", "error"], ["lemmas", "lemmatized"]):
        plan = plan_of(out.select("id", *columns))
        assert "Generate" not in plan and "AS _slots" not in plan


def test_only_repeated_keys_are_compared(spark):
    rows = [(1, 1, "a", 5), (1, 1, "b", 6), (1, 2, "c", 1), (None, 2, "d", 1), (None, 2, "e", 1)]
    df = spark.createDataFrame(rows, "batch_id long, line_key long, text string, s long").selectExpr("batch_id", "line_key", "text", "timestamp_seconds(s) AS submitted_at")
    current = current_records(df)
    assert sorted(r.text for r in current.collect()) == ["b", "c", "d"]
    assert "LeftAnti" in plan_of(current)
