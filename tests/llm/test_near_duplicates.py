"""Near-copy groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lemmata.llm import near_duplicates
from lemmata.llm.components import connected_components
from lemmata.llm.near_duplicates import document_groups, likeliest_hubs, similar_documents
from lemmata.llm.shingle_sets import all_sets, signatures, sketch_difference, sketches, whole_sketches


def shingles(text, size):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def all_pairs(rows, size, percent):
    """Row number -> least row number of its group."""
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        near = {j for x in s for j in holders.get(x, ())}
        for j in near:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for x in s:
            holders.setdefault(x, []).append(i)
    return [find(i) for i in range(len(rows))], [len(s) for s in sets]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1, 2])] = [f"n{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return words


@pytest.mark.parametrize("seed", range(4))
def test_similar_sets_always_share_a_key(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(250):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([4, 9, 14, 25, 60, 140, 400]))]
        texts += [" ".join(base), " ".join(edited(rng, base, rng.randrange(1, 2 + len(base) // 35)))]
    (_, sets), = all_sets(pa.array(texts), 4)
    of, keys = signatures(sets, 85)
    finer_of, finer = signatures(sets, 85, np.unique(keys))
    bits = sketches(sets)
    checked = 0
    for i in range(0, len(texts), 2):
        a, b = shingles(texts[i], 4), shingles(texts[i + 1], 4)
        assert np.bitwise_count(bits[i] ^ bits[i + 1]).sum() <= len(a ^ b)
        if 100 * len(a & b) >= 85 * len(a | b):
            checked += 1
            assert np.intersect1d(keys[of == i], keys[of == i + 1]).size
            # With every key counted as costly, what takes their place must still bring the pair together.
            assert np.intersect1d(finer[finer_of == i], finer[finer_of == i + 1]).size
    assert checked > 50


@pytest.mark.parametrize("percent", [50, 70, 80])
def test_a_set_shares_a_key_with_the_largest_similar_one(percent):
    for n in range(20, 160, 7):
        words = [f"w{i}" for i in range(100 * n // percent)]
        (_, sets), = all_sets(pa.array([" ".join(words[:n]), " ".join(words)]), 1)
        of, keys = signatures(sets, percent)
        assert np.intersect1d(keys[of == 0], keys[of == 1]).size


@pytest.mark.parametrize("which,costly", [("sf_dir", 1000), ("odd_dir", 1000), ("sf_dir", 0)])
def test_tables_match_all_pairs(spark, request, which, costly, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COSTLY_PAIRS", costly)
    data_dir = request.getfixturevalue(which)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    roots, sizes = all_pairs(rows, 4, 85)
    least = {}
    for (doc, _), r in zip(rows, roots):
        if doc is not None:
            least[r] = min(doc, least.get(r, doc))
    expected = sorted(((d, n, least.get(r)) for (d, _), r, n in zip(rows, roots, sizes)), key=repr)
    assert sorted(map(tuple, document_groups(spark, data_dir).collect()), key=repr) == expected


def test_small_rows(spark):
    # Made-up texts for the test.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  b"), (6, "a"), (None, "a b"), (7, " ".join(base)), (7, " ".join(base))]
    rows += [(10 + i, " ".join(edited(rng, base, 2))) for i in range(30)] + [(50, "x y " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'q' as node", "1 as `group`", "2 as key")
    got = similar_documents(docs, 5, 80).collect()
    assert len(got) == len(rows) and {r.node for r in got} == {"q"}
    roots, sizes = all_pairs(rows, 5, 80)
    groups = {}
    for r in got:
        if r.group is not None:
            groups.setdefault(r.group, []).append(str(r.doc_id))
    expected = {}
    for (doc, _), r, n in zip(rows, roots, sizes):
        if n:
            expected.setdefault(r, []).append(str(doc))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (900, 901), (901, 900), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}


def test_whole_sketches_never_overrate_a_difference_and_tell_long_texts_apart():
    words = [f"w{i}" for i in range(9000)]
    changed = words[:4000] + ["x"] + words[4001:]
    texts = [" ".join(w) for w in (words, changed, words[:7000], [f"v{i}" for i in range(9000)], ["one"], [])]
    ((_, sets),) = all_sets(pa.array(texts), 5)
    found = [np.frombuffer(s.as_buffer(), np.uint64) for s in whole_sketches(sets)]
    own = [set(sets.shingle[a:b].tolist()) for a, b in zip(sets.starts[:-1], sets.starts[1:], strict=True)]
    for a in range(len(texts)):
        for b in range(len(texts)):
            assert sketch_difference(found[a], found[b]) <= len(own[a] ^ own[b])
    assert sketch_difference(found[0], found[1]) > 0
    assert sketch_difference(found[0], found[3]) > 9000 // 2


def test_a_node_is_compared_with_one_hub_however_many_it_meets(spark):
    buckets = [(k, n) for k in range(40) for n in range(12) if (k * 7 + n * 5) % 11 > 2]
    placed = spark.createDataFrame([(k, n, n) for k, n in buckets], "key long, node long, root long")
    found = {r.a: r.b for r in likeliest_hubs(placed, 0).collect()}
    assert likeliest_hubs(placed, 0).count() == len(found) >= 10
    keys = {n: {k for k, m in buckets if m == n} for n in range(12)}
    assert all(a != b and keys[a] & keys[b] for a, b in found.items())
    connected = placed.withColumn("root", F.lit(0).cast("long"))
    assert likeliest_hubs(connected, 0).isEmpty()
