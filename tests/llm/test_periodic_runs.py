"""Runs found over a grammar must equal those of a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lemmata.llm.periodic_runs import find_runs, pair_phrases, run_digests, with_periodic_runs
from lemmata.llm.words import mix


def plain_runs(words: list[int]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            end = start
            while end < len(words) and equal[end]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_text(pick: random.Random) -> list[int]:
    words: list[int] = []
    letters = pick.choice([1, 2, 3, 6])
    for _ in range(pick.randint(0, 8)):
        unit = [pick.randint(1, letters) for _ in range(pick.randint(1, 12))]
        repeated = unit * pick.randint(1, 9)
        words += repeated[: pick.randint(1, len(repeated))]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_equals_a_search_for_every_period(seed):
    pick = random.Random(seed)
    for _ in range(100):
        texts = [made_up_text(pick) for _ in range(3)]
        flat = np.array([w for t in texts for w in t], np.uint64)
        runs = find_runs(mix(flat), np.repeat(np.arange(3), [len(t) for t in texts]))
        expected, first = [], 0
        for t in texts:
            expected += [(s + first, e + first, p) for s, e, p in plain_runs(t)]
            first += len(t)
        assert list(zip(runs.start, runs.end, runs.period)) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_phrases_form_a_grammar():
    words = mix(np.array([1, 2, 3, 4] * 6 + [9, 1, 2, 3, 4], np.uint64))
    phrases, left_over = pair_phrases(words, np.zeros(len(words), np.int64))
    expansion = {}
    for name, start, end in zip(phrases.name, phrases.start, phrases.end):
        assert expansion.setdefault(name, words[start:end].tolist()) == words[start:end].tolist()
    # Every place between two words is the middle of one phrase, or lies between symbols that are left over.
    assert sorted([*phrases.middle, *left_over]) == list(range(len(words)))
    assert len(left_over) < len(words) // 2


def test_odd_rows(spark):
    # Made-up texts: nulls, white space only, tabs, letters of several bytes, a run at each end, repeated rows.
    texts = [None, "", " \t\n", "é\té é\né  é é é", "a b " * 4 + "end", "x " + "p q r " * 5, "x " + "p q r " * 5, "only words"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, collapsed int")
    rows = with_periodic_runs(docs).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [[], [], [], [(0, 7, 1)], [(0, 8, 2)], [(1, 15, 3)], [(1, 15, 3)], []]
    assert [r.collapsed for r in rows] == ["", "", "", "é", "a b end", "x p q r", "x p q r", "only words"]
    assert with_periodic_runs(docs.limit(0)).count() == 0
    digests = run_digests(docs).orderBy("doc_id").collect()
    assert [r.exponent_milli for r in digests] == [None, None, None, 7000, 4000, 5000, 5000, None]
