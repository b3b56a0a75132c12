"""Large bodies, trailing text, integer counts, line ends and empty languages; expected values are written by hand."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from lemmata.functions.text import strip_ends
from lemmata.operators.numbering import number_within_groups
from lemmata.operators.rules import guess_lemmas
from lemmata.plans import jobs

NOW = datetime.datetime(2026, 3, 1)
REQUEST = "request_id long, route string, lang string, body string, received_at timestamp"


def test_only_the_very_end_is_stripped(spark):
    texts = ["cats \u0085", "cats  ", " \ncats\n ", "\x00a\x1f"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ends("t").alias("s")).collect()
    assert [r.s for r in got] == ["cats \u0085", "cats  ", "cats", "a"]


def test_empty_language_is_installed_once(spark, tmp_path):
    rows = [(1, "lemma", lang, "ab", "a", "f", NOW) for lang in ("", "de")]
    imports = "import_id long, model string, lang string, form string, lemma string, file_name string, imported_at timestamp"
    spark.createDataFrame(rows, imports).write.parquet(str(tmp_path / "imports"))
    for job in (jobs.install_lexicon, jobs.refresh_lexicon):
        root = str(tmp_path / job.__name__)
        for _ in range(2):
            stored = job(spark, str(tmp_path / "imports"), root)
            assert sorted(r.lang for r in stored.collect()) == ["", "de"]


def test_numbering_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(60_000).select(F.when(F.col("id") < 50_000, 1).otherwise(F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 60_013).alias("k"))
        got = number_within_groups(rows, "g", "k", "n").groupBy("g").agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).collect()
        assert all(r[1] == r[2] == r[4] + 1 and r[3] == 0 for r in got)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_rules_with_long_suffixes_apply(spark):
    suffix = "abcdefghijklmnop"
    rules = spark.createDataFrame([("m", "l", suffix, 16, "x", 3)], "model string, lang string, suffix string, strip int, append string, support long")
    forms = spark.createDataFrame([("m", "l", "q" + suffix)], "model string, lang string, form string")
    assert guess_lemmas(forms, rules).first().lemma == "qx"
