"""Lemmas and pairs are counted without grouping the tokens of a line."""

from __future__ import annotations

from lemmata.operators.analysis import lemma_bigrams, lemma_frequencies
from lemmata.operators.lemmatize import lines_with_lemmas
from tests.test_lemmas_in_rows import plan_of, sample_lexicon, sample_lines


def test_lines_are_counted_without_their_keys(spark):
    lines = lines_with_lemmas(sample_lines(spark), sample_lexicon(spark), keys=["id"])
    words = lemma_frequencies(lines)
    assert {(r.lang, r.lemma): (r.occurrences, r.lines, r.forms) for r in words.collect()} == {
        ("en", "cat"): (3, 2, 2), ("en", "see"): (2, 2, 1), ("en", "dog"): (1, 1, 1), ("de", "Katze"): (1, 1, 1),
    }
    pairs = lemma_bigrams(lines)
    assert {(r.first, r.second): (r.occurrences, r.lines) for r in pairs.select("first", "second", "occurrences", "lines").collect()} == {
        ("cat", "see"): (2, 2), ("see", "dog"): (1, 1), ("see", "cat"): (1, 1),
    }
    for df in (words, pairs):
        assert not any("Exchange" in line and "id#" in line for line in plan_of(df).splitlines())
