"""Weights of lemmas, and guessed lemmas, need no shuffle of token rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lemmata.functions.text import run_lengths
from lemmata.operators.analysis import lemma_tfidf
from lemmata.plans import queries


def test_run_lengths_count_equal_items(spark):
    rows = spark.createDataFrame([(["b", "a", "b", "b"],), ([],), (None,)], "x array<string>")
    found = [r[0] for r in rows.select(run_lengths("x")).collect()]
    assert [tuple(i) for i in found[0]] == [("a", 1, 4, 1), ("b", 3, 4, 0)]
    assert not found[1] and not found[2]


def test_only_totals_are_shuffled_for_weights(spark):
    lines = spark.createDataFrame(
        [(1, 1, "en", ["be", "a", "be"]), (1, 2, "en", ["a"]), (1, 3, "en", []), (2, 1, "de", ["a"])],
        "batch_id long, line_key long, model_lang string, lemmas array<string>",
    )
    found = lemma_tfidf(lines)
    assert "hashpartitioning(batch_id" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {(r.batch_id, r.line_key, r.lemma): (r["count"], r.tf, r.tfidf) for r in found.collect()}
    assert rows == {
        (1, 1, "be"): (2, 2 / 3, 2 / 3 * math.log(2)), (1, 1, "a"): (1, 1 / 3, 0.0), (1, 2, "a"): (1, 1.0, 0.0), (2, 1, "a"): (1, 1.0, 0.0)
    }


def test_unknown_tokens_are_guessed_once(spark, sf_dir, monkeypatch):
    """The lexicon with guesses is stored: reading it again doesn't search the lines again."""
    used = []
    lemmatize = queries.lemmatize_records
    monkeypatch.setattr(queries, "lemmatize_records", lambda records, lexicon: used.append(lexicon) or lemmatize(records, lexicon))
    assert queries.lemmatize_with_fallback(spark, sf_dir).where(F.col("lemmatized").isNotNull()).count() > 0
    assert "token" not in used[0].table._jdf.queryExecution().optimizedPlan().toString()
