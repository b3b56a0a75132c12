"""Text counts and quality verdicts against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from lemmata.llm.quality_rules import FORM, LENGTH_AND_REPETITION, keep_good_documents, order_rules, quality_verdicts

SPACE = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    text = text or ""
    words = SPACE.findall(text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if many[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed,
    )


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_counts_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    texts = sorted(((r.doc_id, *plain(r.text)) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()), key=repr)
    rows = quality_verdicts(spark, data_dir).collect()
    assert sorted((tuple(r)[:7] for r in rows), key=repr) == texts
    assert all(not r.kept for r in rows if r.base_failed)


# Made-up texts for the test.
PROSE = " ".join(f"word{i % 67} and{i % 13}" for i in range(90))
ROWS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a b a b a b a"), (5, "\x0ba\fb\rc d\n\na"), (6, PROSE), (7, PROSE), (8, PROSE.upper()),
    (9, " | ".join(PROSE.split())), (10, "x " * 40_000), (11, "a\x1cb c d a\x1cb c d é😀"), (None, PROSE), (13, "one two three"),
]


def test_small_rows(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string").selectExpr("*", "1 as n_words", "'x' as words")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:7] for r in quality_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: plain(t) for i, t in ROWS}
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["6", "7", "None"]


def test_order_keeps_every_rule_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string")
    rules = LENGTH_AND_REPETITION + FORM
    assert sorted(r.name for r in order_rules(docs, rules)) == sorted(r.name for r in rules)
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_good_documents_are_kept(spark, sf_dir):
    """Labelled documents of 50 words or more: good ones stay, and nearly all bad ones go."""
    verdicts = quality_verdicts(spark, sf_dir).where("n_words >= 50")
    rows = verdicts.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)
