"""Packing: exact round trip of the tokens, gapless sequences, and the plan against plain best-fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lemmata.llm import packing
from lemmata.llm.packing import pack, pack_documents, packed_documents, plan_best_fit
from lemmata.llm.tables import materialize

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [x for x in free if x >= n]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - n)
        else:
            free.append(capacity - n)
    return len(free)


@pytest.mark.parametrize("seed", range(8))
def test_plan_uses_as_many_sequences_as_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 200])
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.choice([1, 40, 600]))]
    plan = plan_best_fit(Counter(lengths), capacity)
    used = defaultdict(list)
    for s in plan:
        for rank in range(s.first_rank, s.end_rank):
            k = rank - s.first_rank
            at = s.first_offset + k % s.per_sequence * s.slot_length
            used[s.first_sequence + k // s.per_sequence].append((at, at + s.slot_length))
    assert sum(map(len, used.values())) == len(lengths)
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(used) == plain_best_fit(lengths, capacity)


def test_plan_rejects_lengths_beyond_the_capacity():
    with pytest.raises(ValueError):
        plan_best_fit({9: 1}, 8)


# Made-up texts with odd characters, for the test only.
ODD = [
    None, "", " ", "\n\n", "Hello  World", "it's we'll\tTHEY'RE", "a\x1cb\x1f c\x0bd", "x y z", "été ̈u",
    "<|endoftext|> a<|startoftext|>b", "汉字 漢字 12345", "Σίσυφος ΟΔΟΣ", "word " * 700, "Hello  World", "😀😀 ‍",
]


def test_pieces_hold_each_document_exactly(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, offset string, rank int")
    rows = pack_documents(docs, VOCABULARY, capacity=100).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [100 * r.piece for r in pieces]
        assert all(r.length == 100 for r in pieces[:-1]) and len(ids) == sum(r.length for r in pieces)
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    check_layout(rows, 100)


def check_layout(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    return len(sequences)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tables_are_packed_tightly(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = packed_documents(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        for start in range(0, len(ids), 4096):
            part = ids[start : start + 4096].tobytes()
            expected[doc.doc_id, start // 4096] = (start, len(part) // 4, zlib.crc32(part))
    assert len(rows) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    used = check_layout(rows, 4096)
    assert used <= 1.02 * -(-sum(r.length for r in rows) // 4096) + 1


def test_empty_table_stays_empty(spark):
    rows = pack(spark.createDataFrame([], "length int, sequence_id string"), "length", 10)
    assert rows.columns == ["length", "sequence_id", "offset"] and rows.count() == 0


def test_a_task_needs_one_python_process(spark, monkeypatch):
    """A second one beside the tokenizer would double the memory that tasks hold."""
    written = []

    def recorded(df, name):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(packing, "materialize", recorded)
    docs = spark.createDataFrame([(i, "a " * (i % 7)) for i in range(50)], "doc_id bigint, text string")
    rows = pack_documents(docs, VOCABULARY, capacity=4).collect()
    check_layout(rows, 4)
    assert [plan.count("ArrowEvalPython") for plan in written] == [1]
