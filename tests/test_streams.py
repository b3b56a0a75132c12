"""Streaming jobs: split input, stop and restart, replay a micro-batch, compare with batch results."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from lemmata.plans import jobs
from lemmata.plans import reference_sql as ref
from lemmata.session import work_path
from lemmata.sources.lexicon import Lexicon
from lemmata.sources.tables import table_path
from lemmata.streaming import streams
from lemmata.streaming.lemma_counts import count_lemmas_stream, lemma_counts
from lemmata.streaming.waiting_requests import follow_requests_stream, overdue_requests
from tests.conftest import assert_same_rows, duck, rows_of
from tests.payload_model import judged_requests

PARTS = 4


def _split(spark, src: str, folder: str, parts: int = PARTS) -> list[str]:
    """Write the rows of ``src`` in order as ``parts`` consecutive Parquet files."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    names = []
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"part-{i}.parquet"
        pq.write_table(chunk, os.path.join(folder, "." + name + ".tmp"))
        names.append(os.path.join(folder, name))
    return names


def _publish(names):
    """Make staged files visible to the stream (names starting with '.' are ignored)."""
    for n in names:
        folder, name = os.path.split(n)
        os.rename(os.path.join(folder, "." + name + ".tmp"), n)


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def lexicon(spark, odd_dir):
    root = work_path(spark, "lexicon")
    jobs.install_lexicon(spark, table_path(odd_dir, "lexicon_imports"), root)
    return Lexicon.load(spark, root)


def _run_in_two_parts(spark, table, odd_dir, tmp_path, start):
    src = str(tmp_path / "src")
    names = _split(spark, table_path(odd_dir, table), src)
    checkpoint = str(tmp_path / "checkpoint")
    _publish(names[:2])
    start(src, checkpoint)
    _drop_last_commit(checkpoint)
    _publish(names[2:])
    start(src, checkpoint)
    start(src, checkpoint)


def test_stream_lemmatize_records_restarts(spark, odd_dir, lexicon, tmp_path):
    target = str(tmp_path / "target")
    _run_in_two_parts(
        spark, "text_records", odd_dir, tmp_path,
        lambda src, cp: streams.lemmatize_records_stream(spark, src, lexicon, target, cp),
    )
    expected = duck(ref.LEMMATIZE_TEXT_RECORDS_SQL, odd_dir)
    assert_same_rows(streams.read_lemmatized(spark, target), expected)


def test_stream_lemma_counts_restarts(spark, odd_dir, lexicon, tmp_path):
    lines, counts = str(tmp_path / "lines"), str(tmp_path / "counts")
    _run_in_two_parts(
        spark, "text_records", odd_dir, tmp_path,
        lambda src, cp: count_lemmas_stream(spark, src, lexicon, lines, counts, cp, max_files_per_trigger=1),
    )
    assert_same_rows(lemma_counts(spark, counts), duck(ref.LEMMA_FREQUENCIES_SQL, odd_dir))


def test_stream_term_counts_restarts(spark, odd_dir, lexicon, tmp_path):
    result = str(tmp_path / "result")
    sums = str(tmp_path / "sums")
    _run_in_two_parts(
        spark, "term_counts", odd_dir, tmp_path,
        lambda src, cp: streams.consolidate_term_counts_stream(spark, src, lexicon, sums, result, cp),
    )
    expected = duck(ref.CONSOLIDATE_TERM_COUNTS_SQL, odd_dir)
    actual = spark.read.parquet(result).select(*expected.columns)
    assert_same_rows(actual, expected)


def test_stream_requests_restarts(spark, odd_dir, lexicon, tmp_path):
    target, quarantine = str(tmp_path / "target"), str(tmp_path / "quarantine")
    _run_in_two_parts(
        spark, "lemma_requests", odd_dir, tmp_path,
        lambda src, cp: streams.serve_requests_stream(spark, src, lexicon, target, cp, quarantine),
    )
    table = streams.requests_table(spark, target).toPandas()
    assert not table.request_id.duplicated().any()
    requests = pd.read_parquet(table_path(odd_dir, "lemma_requests"))
    pairs = duck("WITH " + ref.INSTALLED_CTE.strip() + " SELECT * FROM installed_pairs", odd_dir)
    judged = judged_requests(requests, set(pairs.itertuples(index=False, name=None)))
    cols = ["request_id", "route", "error"]
    assert rows_of(table, cols) == rows_of(judged, cols)
    set_aside = streams.quarantined(spark, quarantine).toPandas()
    assert rows_of(set_aside, cols) == rows_of(judged[judged.error.notna()], cols)
    first = requests.groupby("request_id").received_at.min()
    assert [first[r.request_id].timestamp() for r in set_aside.itertuples()] == [r.received_at.timestamp() for r in set_aside.itertuples()]
    batch = jobs.serve_requests_job(
        spark, table_path(odd_dir, "lemma_requests"), lexicon_root(lexicon), str(tmp_path / "batch"), "lines"
    ).toPandas()
    mine = table[table.route == "lines"]
    assert rows_of(mine, ["request_id", "lang", "error", "response"]) == rows_of(
        batch, ["request_id", "lang", "error", "response"]
    )


def lexicon_root(lexicon: Lexicon) -> str:
    return lexicon.table.inputFiles()[0].rsplit("/model=", 1)[0]


def test_stream_overdue_requests_restarts(spark, odd_dir, tmp_path):
    target = str(tmp_path / "target")
    served_path = table_path(odd_dir, "served_requests")
    _run_in_two_parts(
        spark, "lemma_requests", odd_dir, tmp_path,
        lambda src, cp: follow_requests_stream(spark, src, served_path, target, cp),
    )
    requests = pd.read_parquet(table_path(odd_dir, "lemma_requests")).sort_values("received_at")
    replies = pd.read_parquet(served_path).groupby("request_id").served_at.min()
    first = requests.drop_duplicates("request_id").set_index("request_id")
    first["served_at"] = replies.reindex(first.index)
    late = first.served_at.fillna(requests.received_at.max()) - first.received_at > pd.Timedelta(hours=6)
    assert 0 < late.sum() < len(first)
    expected = first[late].reset_index()[["request_id", "route", "received_at", "served_at"]]
    assert_same_rows(overdue_requests(spark, target), expected)
