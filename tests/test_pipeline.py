"""The saved and reloaded lemmatization chain."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lemmata.plans import jobs
from lemmata.plans import queries as q
from lemmata.plans import reference_sql as ref
from lemmata.plans.pipeline import lemma_pipeline
from lemmata.session import work_path
from lemmata.sources.tables import table_path
from tests.conftest import assert_same_rows, duck, rows_of


def test_saved_chain_matches_lemma_arrays(spark, odd_dir):
    actual = q.lemma_model_save_load(spark, odd_dir)
    assert actual.columns == ["batch_id", "line_key", "submitted_at", "lemmas"]
    arrays = duck(ref.LEMMA_ARRAY_SQL, odd_dir)
    got = actual.where(F.col("lemmas").isNotNull())
    assert_same_rows(got, arrays[["batch_id", "line_key", "submitted_at", "lemmas"]])
    total = duck("SELECT count(*) AS n FROM text_records", odd_dir).n[0]
    assert actual.count() == total


def test_loaded_chain_equals_unsaved_chain(spark, sf_dir, tmp_path):
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(sf_dir, "lexicon_imports"), root)
    records = q._records(spark, sf_dir)
    model = lemma_pipeline(root).fit(records)
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert loaded.stages[1].getOrDefault("lexiconPath") == root
    cols = ["batch_id", "line_key", "submitted_at", "lemmas", "lemmatized"]
    a = rows_of(model.transform(records).select(*cols).toPandas(), cols)
    b = rows_of(loaded.transform(records).select(*cols).toPandas(), cols)
    assert a == b
