"""The factorisation machine: its sum over pairs, odd rows, and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np

from lemmata.llm.quality_classifier import WORD_BUCKETS, Model, fit, quality_score, scored_documents, train_classifier


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = Model(0.3, rng.normal(size=WORD_BUCKETS + 40), rng.normal(size=(WORD_BUCKETS + 40, 5)))
    features, starts = np.array([WORD_BUCKETS + 1, 7, 9, WORD_BUCKETS + 2, WORD_BUCKETS + 3]), np.array([0, 3, 5])
    got, x, _ = model.margins(features, starts)
    for t in range(2):
        at = range(starts[t], starts[t + 1])
        pairs = sum(x[i] * x[j] * model.vectors[features[i]] @ model.vectors[features[j]] for i in at for j in at if i < j)
        assert np.isclose(got[t], 0.3 + sum(model.weights[features[i]] * x[i] for i in at) + pairs, atol=1e-4)


def test_fit_learns_a_pair():
    rng = np.random.default_rng(1)
    kinds = rng.integers(0, 2, (3000, 2))
    texts = [WORD_BUCKETS + np.array([a, 2 + b]) for a, b in kinds]
    labels = (kinds[:, 0] ^ kinds[:, 1]).astype(np.float32)
    model = fit(texts, labels, WORD_BUCKETS + 4, epochs=30)
    margins = model.margins(np.concatenate(texts), 2 * np.arange(3001))[0]
    assert ((margins > 0) == (labels > 0)).mean() > 0.99


def test_held_out_documents_are_judged_well(spark, sf_dir):
    root = sf_dir.replace("sf0.01", "sf0.1")
    rows = scored_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.predicted for r in rows if r.quality == 1], [r.predicted for r in rows if r.quality == 0]
    assert len(bad) > 50 and np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_odd_rows(spark, odd_dir):
    rows = scored_documents(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    # Made-up texts for the test.
    docs = spark.createDataFrame([(1, None, None), (2, "", 1), (2, "", 1), (3, "a " * 90_000, -5), (None, "b", 2)], "doc_id int, text string, size int")
    for labels in ([], [(1, 1), (1, 0), (3, None), (None, 1), (2, 0)]):
        model = train_classifier(docs, spark.createDataFrame(labels, "doc_id int, label int"), ("size",))
        scores = docs.select(quality_score(model, docs.text, docs["size"]).alias("s")).collect()
        assert len(scores) == 5 and all(0 <= r.s <= 1 for r in scores)
    assert docs.limit(0).select(quality_score(model, docs.text, docs["size"]).alias("s")).count() == 0
