"""Learned suffix rules: hand-made pairs, held-out accuracy and the fallback lemmatization."""

from __future__ import annotations

from pyspark.sql import functions as F

from lemmata.operators.rules import guess_lemmas, learn_rules
from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from tests.conftest import duck


def test_rules_from_small_lexicon(spark):
    pairs = [
        ("lemma_antbnc", "en", "cats", "cat"), ("lemma_antbnc", "en", "dogs", "dog"),
        ("lemma_antbnc", "en", "runs", "run"), ("lemma_antbnc", "en", "running", "run"),
        ("lemma_antbnc", "en", "jumping", "jump"), ("lemma_antbnc", "en", "went", "go"),
        ("lemma", "de", "katzen", "katze"),
    ]
    lex = spark.createDataFrame(pairs, "model string, lang string, form string, lemma string")
    rules = learn_rules(lex)
    forms = spark.createDataFrame(
        [("lemma_antbnc", "en", "bats"), ("lemma_antbnc", "en", "walking"), ("lemma_antbnc", "en", "x"),
         ("lemma", "de", "tatzen"), ("lemma", "fr", "chats")],
        "model string, lang string, form string",
    )
    got = {r.form: r.lemma for r in guess_lemmas(forms, rules).collect()}
    assert got["bats"] == "bat"
    assert got["walking"] == "walk"
    assert got["tatzen"] == "tatze"
    assert got["chats"] == "chats"  # no rules for this language: unchanged


def test_held_out_accuracy_is_reported(spark, sf_dir):
    out = q.learn_lemma_rules(spark, sf_dir).toPandas()
    pairs = duck("WITH " + ref.INSTALLED_CTE.strip() + " SELECT * FROM installed_pairs", sf_dir)
    assert len(out) == len(pairs)
    scored = out[out.test_forms > 0]
    assert ((scored.accuracy >= 0) & (scored.accuracy <= 1)).all()
    assert (out.correct <= out.test_forms).all()


def test_fallback_changes_only_unknown_word_tokens(spark, sf_dir):
    plain = duck(ref.LEMMATIZE_TEXT_RECORDS_SQL, sf_dir).set_index(["batch_id", "line_key"])
    fb = q.lemmatize_with_fallback(spark, sf_dir).toPandas().set_index(["batch_id", "line_key"])
    assert sorted(fb.index) == sorted(plain.index)
    both = plain.join(fb, rsuffix="_fb")
    assert (both.error.fillna("-") == both.error_fb.fillna("-")).all()
    ok = both[both.lemmatized.notna()]
    same_len = ok.lemmatized.str.split(" ").str.len() == ok.lemmatized_fb.str.split(" ").str.len()
    assert same_len.mean() > 0.99
    assert (ok.lemmatized != ok.lemmatized_fb).any()
