"""Terms and phrases of lines: counted as plain Python does, and shuffled without more than is needed for that."""

from __future__ import annotations

import random
import re
from collections import Counter
from lemmata.operators.terms import term_counts


def exchanged(df) -> list[str]:
    """What the rows of each shuffle are dealt by, without the ids of columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", x) for x in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)]


def made_up_lines() -> list[tuple[str, list[str]]]:
    pick = random.Random(3)
    return [("en", pick.choices(["a", "b", "c", "d e", ",", "7"], k=pick.randrange(12))) for _ in range(60)] + [("de", ["a", "b", "a", "b"]), ("de", [])]


def test_all_terms_that_begin_at_a_word_are_shuffled_as_one_row(spark):
    lines = made_up_lines()
    occurrences, in_lines = Counter(), Counter()
    for lang, lemmas in lines:
        runs = [(lang, *lemmas[i : i + n]) for n in (2, 3, 4) for i in range(len(lemmas) - n + 1)]
        runs = [run for run in runs if all(word in "abc" for word in run[1:])]
        occurrences.update(runs)
        in_lines.update(set(runs))
    found = term_counts(spark.createDataFrame(lines, "lang string, lemmas array<string>"), 3)
    expected = {run: (n, in_lines[run]) for run, n in occurrences.items() if n > 1}
    assert {(r.lang, *r.lemmas): (r.occurrences, r.lines) for r in found.collect()} == expected
    assert set(exchanged(found)) == {"lang, a, b, 3"}
