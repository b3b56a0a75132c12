"""Shards have equal sizes and gapless slots, and keep linked documents together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from lemmata.llm.sharding import balanced_shards, document_shards, shard_documents


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_documents(spark, request, which):
    data_dir = request.getfixturevalue(which)
    texts = Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
        for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    )
    rows = document_shards(spark, data_dir).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    check(rows, 8)


def test_few_links_are_cut(spark):
    rng = random.Random(2)
    groups = [(g, k) for g in range(120) for k in range(rng.choice([2, 3, 9, 20]))] + [(999, k) for k in range(700)]
    ids = {x: i for i, x in enumerate(groups)}
    links = [(i, ids[(g, 0)]) for (g, k), i in ids.items() if k]
    nodes = spark.createDataFrame([(i,) for i in range(len(groups) + 900)], "node long")
    rows = balanced_shards(nodes, spark.createDataFrame(links, "a long, b long"), 4).collect()
    assert sorted(r.node for r in rows) == list(range(len(groups) + 900))
    check(rows, 4)
    shard = {r.node: r.shard for r in rows}
    assert sum(shard[a] != shard[b] for a, b in links) < 0.35 * len(links)


def test_equal_texts_stay_together(spark):
    sizes = [2] * 300 + [5] * 60 + [20] * 20 + [300] * 3
    texts = [f"text {g}" for g, n in enumerate(sizes) for _ in range(n)] + [f"single {i}" for i in range(1500)]
    random.Random(3).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    rows = shard_documents(docs, 4).collect()
    check(rows, 4)
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert [t for t, found in shards.items() if len(found) > 1] == []


def test_chains_gather(spark):
    links = [(6 * c + i, 6 * c + i + 1) for c in range(100) for i in range(5)]
    nodes = spark.createDataFrame([(i,) for i in range(1200)], "node long")
    rows = balanced_shards(nodes, spark.createDataFrame(links, "a long, b long"), 4).collect()
    check(rows, 4)
    shard = {r.node: r.shard for r in rows}
    assert sum(shard[a] != shard[b] for a, b in links) < 0.35 * len(links)


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "same"), (3, "same"), (4, "x" * 200_000), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'n' as node", "7 as shard", "8 as rank")
    got = shard_documents(docs, 3).collect()
    assert len(got) == len(rows) and {r.node for r in got} == {"n"}
    check(got, 3)
    assert shard_documents(docs.limit(0), 3).count() == 0
