"""Guess-and-check encoding must equal the library's own encoding of the same tokenizer file."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lemmata.llm.bpe import MergeTable, WordEncoder, encode_documents, encoded_documents
from lemmata.llm.tables import read_documents

# Texts made up to hold what encoders get wrong: special tokens, contractions, case, and odd characters.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "They'll say 'tis ''''s !!!'s", "<|endoftext|>x <|startoftext|>a's<|endoftext|>",
    "tab\tnew\x0bline\x0c\x1c\x1d a\x85b \xa0 é é Ǆ İx ΑΣ Σ", "日本語 \U0001f600\U0001f600 ½²x 123", "A" * 5000, "!?" * 3000, "x\x00y",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def test_equals_the_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    tokenizer = Tokenizer.from_file(vocabulary)
    pick = random.Random(7)
    syllables = ["an", "th", "er", "ing", "on", "re", "ti", "ß", "É", "q", "xx", "'", "7", "-", "'s", "tion"]
    texts = ODD_TEXTS + [
        " ".join("".join(pick.choices(syllables, k=pick.randint(1, 9))) for _ in range(30)) for _ in range(300)
    ]
    got = [(ids, encoder.decode(ids)) for ids in encoder.encode_batch(texts)]
    assert got == [plain(tokenizer, t) for t in texts]


def test_compatible_pairs_are_those_that_merging_keeps_apart():
    letters = {c: i for i, c in enumerate("abc")}
    merges = [("a", "b"), ("a", "a"), ("ab", "c"), ("b", "c"), ("aa", "ab")]
    names = letters | {a + b: len(letters) + i for i, (a, b) in enumerate(merges)}
    table = MergeTable(names, merges)

    def merged(text: str) -> list[str]:
        parts = list(text)
        while found := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
            at = min(found)[1]
            parts[at : at + 2] = ["".join(parts[at : at + 2])]
        return parts

    sound = [t for t in names if merged(t) == [t]]
    assert sorted(sound) == sorted(t for t, i in names.items() if table.sound[i])
    for a in sound:
        for b in sound:
            apart = table.compatible(np.array([names[a]]), np.array([names[b]]))[0]
            assert apart == (merged(a + b) == [a, b]), (a, b)


def test_documents(spark, odd_dir, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {
        r.doc_id: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        for r in read_documents(spark, odd_dir).collect()
        for ids, decoded in [plain(tokenizer, r.text)]
    }
    assert {r[0]: tuple(r[1:]) for r in encoded_documents(spark, odd_dir).collect()} == expected


def test_other_columns_and_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", "old"), (2, None, "old")], "key int, text string, decoded string")
    rows = encode_documents(docs, vocabulary).orderBy("key").collect()
    assert [(r.key, r.text, len(r.ids) // 4, r.decoded) for r in rows] == [(1, "a b", 2, "a</w> b</w>"), (2, None, 0, "")]
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
