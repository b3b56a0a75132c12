"""Distances summed over the tree must equal those of a plain comparison of all pairs of sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lemmata.llm.source_divergence import document_sources, pair_corrections, source_divergence

WHOLE = 1_000_000_000


def plain(docs, least_docs: int = 10) -> set[tuple]:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources[lang].add(source)
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    rows = set()
    for lang, own in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def shares(source):
            found = counts[lang, source]
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + WHOLE * (found[t] + 2) // total for t in kept}

        by_source, usual = {s: shares(s) for s in own}, shares(None)

        def ranked(part, source, items):
            order = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            rows.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order))

        for source in own:
            p = by_source[source]
            ranked("pair", source, [
                (o, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)) for o, q in by_source.items() if o != source
            ])
            over = [(t, (p[t] - usual[t]) ** 2 // (p[t] + usual[t])) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
            ranked("term", source, sorted(over, key=lambda x: (-x[1], x[0].encode()))[:10])
    return rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_documents(spark, request, which):
    data_dir = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang", "source").collect()
    got = [tuple(r) for r in document_sources(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs)


def test_small_and_odd_tables(spark):
    # Made-up rows: nulls, a language without terms, a source without terms, repeated rows, equal values.
    rows = [("b a A", "x", "s1"), ("a é", "x", "s2"), ("É a", "x", None), ("12 !", "x", "s3"), (None, "y", "s1"), ("", "y", "s2"), ("b b", None, "s1")]
    docs = spark.createDataFrame(rows * 2, "text string, lang string, source string")
    for least in (1, 3, 5):
        got = [tuple(r) for r in source_divergence(docs, least_docs=least).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows * 2, least)
    assert source_divergence(docs.limit(0)).count() == 0


def test_trees_may_be_cut_anywhere():
    rng = np.random.default_rng(3)
    paths = sorted({tuple(sorted({int(s): int(rng.integers(5, 8)) for s in rng.integers(0, 5, 4)}.items())) for _ in range(60)})

    def total(parts):
        sums = Counter()
        for part in parts:
            flat = np.array([x for p in part for x in p])
            places = np.cumsum([0] + [len(p) for p in part])
            a, b, value = pair_corrections(places, flat[:, 0], flat[:, 1], flat[:, 0] % 2 + 1, np.ones(len(part), np.int64))
            for pair, v in zip(zip(a.tolist(), b.tolist()), value.tolist()):
                sums[pair] += v
        return {k: v for k, v in sums.items() if v}

    assert total([paths]) == total([paths[:7], paths[7:20], paths[20:]]) == total([[p] for p in paths])
