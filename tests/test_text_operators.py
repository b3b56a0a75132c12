"""Small cases of phrase search, spelling suggestions, link ranking and topics."""

from __future__ import annotations

import datetime
import random

import pytest
from lemmata.operators.spelling import suggest_known_forms

DAY = datetime.datetime(2026, 3, 2)


def test_one_edit_counts_code_points(spark):
    # Made-up tokens: a character beyond the basic plane, a repeated letter, a very long token, one of two edits.
    words = [("Haus\U0001f600", False), ("Hauss", False), ("haus", False), ("Hasu", False), ("x" * 20_000, False), ("Haut", True), ("!aus", False)]
    tokens = spark.createDataFrame([("de", t, k) for t, k in words], "model_lang string, token string, known boolean")
    lexicon = spark.createDataFrame(
        [("lemma", "de", "Haus", "Haus"), ("lemma", "de", "Haut", "Haut"), ("other", "de", "haus", "no")], "model string, lang string, form string, lemma string"
    )
    rows = {r.token: (r.candidates, r.form, r.usage) for r in suggest_known_forms(tokens, lexicon).collect()}
    assert rows == {"Haus\U0001f600": (1, "Haus", 0), "Hauss": (1, "Haus", 0), "haus": (1, "Haus", 0), "!aus": (1, "Haus", 0)}
