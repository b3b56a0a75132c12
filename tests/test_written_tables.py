"""Jobs that keep or split tables: what they write, and what they leave alone."""

from __future__ import annotations

import datetime
import os
from lemmata.plans import jobs
from lemmata.sources.tables import table_path
from tests.conftest import rows_of
from tests.payload_model import judged_requests
from tests.plain_model import installed, table_rows


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_valid_and_rejected_requests_are_written_apart(spark, odd_dir, tmp_path):
    import pandas as pd

    root, out = str(tmp_path / "lexicon"), str(tmp_path / "judged")
    jobs.install_lexicon(spark, table_path(odd_dir, "lexicon_imports"), root)
    jobs.split_requests_job(spark, table_path(odd_dir, "lemma_requests"), root, out)
    judged = judged_requests(pd.read_parquet(table_path(odd_dir, "lemma_requests")), set(installed(table_rows(odd_dir, "lexicon_imports"))))
    rejected = spark.read.parquet(f"{out}/rejected=true").toPandas()
    valid = spark.read.parquet(f"{out}/rejected=false").toPandas()
    assert rows_of(rejected, ["request_id", "error"]) == rows_of(judged[judged.error.notna()], ["request_id", "error"])
    assert set(valid.request_id) == set(judged[judged.error.isna()].request_id)
