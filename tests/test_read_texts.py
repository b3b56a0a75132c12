"""Reading texts to lemmatize from files of several formats."""

from __future__ import annotations

import json
import os
from urllib.parse import unquote

from lemmata.operators.lemmatize import lemmatize_rows
from lemmata.sources import tables
from lemmata.sources.lexicon import Lexicon
from lemmata.sources.tables import read_texts, table_path
from tests.conftest import duck


def _lexicon(spark):
    rows = [("lemma", "de", "Hunde", "Hund"), ("lemma", "de", "bellten", "bellen"), ("lemma_antbnc", "en", "cats", "cat")]
    return Lexicon(spark.createDataFrame(rows, "model string, lang string, form string, lemma string"))


def test_json_lines_keep_every_row_and_select_only_named_columns(spark, tmp_path):
    records = [
        {"doc_id": 1, "lang": "de", "text": "Die Hunde bellten.", "extra": "x"},
        {"doc_id": 2, "lang": "en", "text": "cats", "extra": "y"},
        {"doc_id": 2, "lang": "en", "text": "cats again"},
        {"doc_id": 3, "lang": None, "text": "kept as is"},
        {"doc_id": 4, "lang": "de", "text": None},
    ]
    path = tmp_path / "texts.json"
    path.write_text("\n".join(json.dumps(r) for r in records) + "\n")
    df = read_texts(spark, str(path), "json", schema="doc_id long, lang string, text string, extra string")
    assert df.columns == ["doc_id", "lang", "text"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted((r["doc_id"], r["lang"], r["text"]) for r in records)


def test_parquet_scan_reads_only_key_language_and_text(spark):
    path = table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    df = read_texts(spark, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,text:string,lang:string>" in plan
    expected = duck("SELECT count(*) AS n FROM documents", os.path.dirname(path)).n[0]
    assert df.count() == expected


def test_whole_text_files_are_keyed_by_path_and_lemmatized(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("Die Hunde\n  bellten.\n")
    (folder / "b.txt").write_text(" \n\t\n")
    (folder / "c.txt").write_text("(Hunde)")
    (folder / "d.txt").write_text("")
    df = read_texts(spark, str(folder), "text", language="de")
    assert df.columns == ["path", "lang", "text"]
    out = lemmatize_rows(df, _lexicon(spark), keys=["path"])
    got = {os.path.basename(r.path): (r.lemmatized, r.error) for r in out.collect()}
    assert got == {"a.txt": ("Die Hund bellen .", None), "b.txt": ("", None), "c.txt": ("( Hund )", None), "d.txt": ("", None)}
    texts = {os.path.basename(r.path): r.text for r in df.collect()}
    assert texts == {p.name: p.read_text() for p in folder.iterdir()}


def test_fixed_language_for_files_without_a_language_column(spark, tmp_path):
    path = tmp_path / "texts.csv"
    path.write_text("id,body\n1,cats\n2,\n")
    df = read_texts(spark, str(path), "csv", keys=("id",), text="body", lang=None, language="en",
                    options={"header": "true"}, schema="id long, body string")
    out = lemmatize_rows(df, _lexicon(spark), keys=["id"])
    got = sorted((r.id, r.lang, r.lemmatized) for r in out.collect())
    assert got == [(1, "en", "cat"), (2, "en", None)]


def test_a_tree_of_many_files_is_listed_some_folders_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LISTED_FILES", 3)
    texts = {f"{a}/{b}/{n}.txt": f"{a} {b} {n}" if n else "" for a in "xy" for b in ("1", "2 [é]") for n in range(3)} | {"top.txt": "top", "x/own.txt": "own"}
    for name, text in (texts | {"_skipped/a.txt": "a", "x/.hidden.txt": "b"}).items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    df = read_texts(spark, str(tmp_path / "in"), "text", options={"recursiveFileLookup": "true"})
    rows = df.collect()
    assert {unquote(r.path).partition("/in/")[2]: r.text for r in rows} == texts and len(rows) == len(texts)
    assert not any(name.endswith(".txt") for name in df.inputFiles())
