"""The stages one after another on small tables."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from lemmata.llm.near_duplicates import drop_similar_documents


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stages_keep_the_columns_and_drop_rows(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < len(STAGES) - 1:
            assert docs.columns == columns
            kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[1] < kept[0] and kept[-1] > 0.3 * kept[0]
    assert docs.select("doc_id").distinct().count() <= kept[-1]


def test_run_packs_what_the_stages_keep(spark, sf_dir):
    rows = run(spark, sf_dir)
    assert rows.count() > 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(rows.columns)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text), (2, text + " x"), (2, text + " x"), (None, text), (5, "other words"), (None, "lone"), (7, None), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    left = sorted((str(r.doc_id), r.text) for r in drop_similar_documents(docs).where("text is not null").collect())
    assert left == [("2", text + " x"), ("5", "other words"), ("8", ""), ("None", "lone")]
    assert drop_similar_documents(docs).where("text is null").count() == 2
