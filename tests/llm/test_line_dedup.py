"""Repeated line runs against a plain search for all common runs."""

from __future__ import annotations

import random
import re

import pytest

from lemmata.llm.line_dedup import documents_without_repeated_lines, drop_repeated_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(rows, min_words):
    """Texts without every line of a run that occurs earlier, for rows with distinct ids in id order."""
    seqs = []
    for _, text in rows:
        lines = (text or "").split("\n")
        seqs.append([(i, x, len(WORD.findall(x))) for i, x in enumerate(lines) if WORD.search(x)])
    where = {}
    for d, seq in enumerate(seqs):
        for p, (_, x, _) in enumerate(seq):
            where.setdefault(x, []).append((d, p))
    out = []
    for d, (doc, text) in enumerate(rows):
        gone = set()
        for p, (_, x, _) in enumerate(seqs[d]):
            for e, q in where[x]:
                if (e, q) >= (d, p):
                    break
                n = words = 0
                while p + n < len(seqs[d]) and q + n < len(seqs[e]) and seqs[d][p + n][1] == seqs[e][q + n][1]:
                    words += seqs[d][p + n][2]
                    n += 1
                if words >= min_words:
                    gone |= {seqs[d][p + k][0] for k in range(n)}
        if not gone:
            out.append((doc, text))
        elif left := [x for i, x in enumerate(text.split("\n")) if i not in gone]:
            if WORD.search("\n".join(left)):
                out.append((doc, "\n".join(left)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_random_lines_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    kinds = ["a", "b c", "d e f", "", "g\th\ti  j\tk", " ", "l m "]
    rows = [(i, "\n".join(rng.choice(kinds) for _ in range(rng.choice([1, 3, 12, 40])))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = [6, 11, 17][seed]
    got = sorted(tuple(r) for r in drop_repeated_lines(docs, min_words=words).collect())
    assert got == plain(rows, words)


def test_documents_match_a_plain_search(spark, sf_dir):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect())
    got = sorted((r.doc_id, r.text) for r in documents_without_repeated_lines(spark, sf_dir).collect())
    assert got == plain(rows, 50)
    assert len(got) < len(rows)


def test_odd_rows(spark, odd_dir):
    assert documents_without_repeated_lines(spark, odd_dir).count() > 0
    # Made-up texts for the test.
    rows = [(None, "a b c\nd"), (1, None), (2, ""), (3, "\n \n"), (4, "a b c\nd"), (4, "a b c\nd"), (5, "x\na b c\nd\ny"), (6, "q\n" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as p", "2 as doc", "3 as names")
    left = drop_repeated_lines(docs, min_words=4)
    assert left.columns == docs.columns
    texts = sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    assert texts == sorted([(None, "a b c\nd"), (1, None), (2, ""), (3, "\n \n"), (5, "x\ny"), (6, "q\n")], key=repr)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
