"""Byte-pair encoding by guess and check, and decoding.

A word is first cut greedily into the longest known tokens. That guess is the true encoding exactly when
every two neighbouring tokens are compatible: merging the two tokens' characters never joins a piece of one
with a piece of the other. Neighbours of many words are tested at once; only words that fail are merged
step by step.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from lemmata.llm.tables import read_documents

# Words whose encoding a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 250_000
# Texts are handled in groups of about this many characters, whose new words are learnt together.
GROUP_CHARACTERS = 1_000_000
# Words for which normalizing means lower-casing: printable ASCII, and also letters of western languages.
_PLAIN = re.compile(r"[!-~]*")
_LATIN = re.compile(r"[!-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0134-\u017E]*")
_NEVER = np.iinfo(np.int64).max


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class MergeTable:
    """The merges of a vocabulary as arrays, and which neighbours they leave apart."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        self.size = size
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1, np.int64)  # when a token is made; -1 for single characters
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        made, first = np.unique(pairs[:, 2], return_index=True)
        self.left[made], self.right[made], self.rank[made] = pairs[first, 0], pairs[first, 1], first
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self._keys, self._ranks = np.append(keys[order], _NEVER), np.append(order, _NEVER)
        self.sound = self._sound()

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When ``a`` and ``b`` merge, or a value beyond all ranks."""
        key = a * self.size + b
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` followed by ``b`` stay apart (with ``until``: before that rank).

        Going back in time, the piece at the end of ``a`` and the one at the start of ``b`` are taken apart
        in the reverse order of their making. They would have merged if their merge came before the
        merge that joined either of them to the rest of its own token. Of equal merges, the left one is first.
        """
        a, b = a.copy(), b.copy()
        ends_a = np.full(len(a), _NEVER) if until is None else until.copy()
        ends_b = ends_a.copy()
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        first = True
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self.merge_rank(x, y)
            joined = (rank < ends_a[open_]) & ((rank < ends_b[open_]) if first else (rank <= ends_b[open_]))
            first = False
            good[open_[joined]] = False
            later_b = self.rank[y] >= self.rank[x]
            split_b, split_a = open_[later_b], open_[~later_b]
            ends_b[split_b], b[split_b] = self.rank[b[split_b]], self.left[b[split_b]]
            ends_a[split_a], a[split_a] = self.rank[a[split_a]], self.right[a[split_a]]
            open_ = open_[~joined & ((self.rank[x] >= 0) | (self.rank[y] >= 0))]
        return good

    def _sound(self) -> np.ndarray:
        """Tokens whose own characters merge into them and nothing else."""
        sound = np.ones(self.size, bool)
        made = np.flatnonzero(self.rank >= 0)
        sound[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        while True:
            now = sound.copy()
            now[made] &= sound[self.left[made]] & sound[self.right[made]]
            if (now == sound).all():
                return sound
            sound = now


class WordEncoder:
    """Encodes texts as the tokenizer described by ``tokenizer_json`` does, a word at a time.

    The tokenizer must be a BPE model that drops white space and never joins text across it. ``encode``
    gives little-endian unsigned 32-bit ids, ``decode`` the text that decoding them gives. Without ``guess``
    all words are merged step by step, which is quicker where most words are rare ones that a guess gets wrong.
    """

    def __init__(self, tokenizer_json: str, guess: bool = True):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        kinds = [p["type"] for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if model["type"] != "BPE" or kinds != ["Split", "ByteLevel"] or spec["decoder"] or model["continuing_subword_prefix"]:
            raise ValueError("the tokenizer must be a BPE model over split words, without a decoder")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._end = model["end_of_word_suffix"] or ""
        self._vocabulary = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._guessing = guess
        self._model = self._library.model
        self._table = MergeTable(self._vocabulary, merges) if guess else None
        self._guessed = {t: i for t, i in self._vocabulary.items() if self._table.sound[i]} if guess else {}
        self._longest = max(map(len, self._vocabulary))
        self._reach: dict[str, int] = {}  # length of the longest token that starts with these five characters
        for token in self._guessed:
            if len(token) > 4:
                self._reach[token[:5]] = max(len(token), self._reach.get(token[:5], 0))
        bytes_as = self._library.pre_tokenizer.pre_tokenize_str
        self._byte_names = {c: bytes_as(chr(c))[0][0] for c in range(0xC0, 0x180) if chr(c).isalpha()}
        names = {i: t for t, i in (self._vocabulary | special).items()}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        self._pieces: dict[str, bytes] = {t: _packed([i]) for t, i in special.items()}
        self._words: dict[str, bytes] = {}

    def _parts(self, word: str) -> list[str]:
        """The stretches of a word that are encoded on their own, one character for each byte."""
        if _PLAIN.fullmatch(word):
            return self._split.findall(word.lower())
        if _LATIN.fullmatch(word):
            return [p.translate(self._byte_names) for p in self._split.findall(word.lower())]
        normal = self._library.normalizer.normalize_str(word)
        return [part for part, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def _guess(self, part: str) -> list[int]:
        """Greedy longest match."""
        ids, at, n, known, reach = [], 0, len(part), self._guessed, self._reach
        while at < n:
            found = known.get(part[at:] + self._end) if n - at <= self._longest else None
            end = n
            if found is None:
                end = min(at + reach.get(part[at : at + 5], 4), n - 1)
                while (found := known.get(part[at:end])) is None:
                    end -= 1
            ids.append(found)
            at = end
        return ids

    def _merged(self, part: str) -> list[int]:
        """Exact merging, step by step."""
        return [token.id for token in self._model.tokenize(part)]

    def _learn_parts(self, parts: list[str]) -> None:
        if not self._guessing:
            self._pieces.update({p: _packed(self._merged(p)) for p in parts})
            return
        guesses = [self._guess(p) for p in parts]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        ids = np.fromiter(chain.from_iterable(guesses), np.int64, counts.sum())
        part = np.repeat(np.arange(len(parts)), counts)
        inner = np.flatnonzero(part[1:] == part[:-1])
        size = self._table.size
        pairs, which = np.unique(ids[inner] * size + ids[inner + 1], return_inverse=True)
        apart = self._table.compatible(pairs // size, pairs % size)[which]
        for at in np.unique(part[inner[~apart]]).tolist():
            guesses[at] = self._merged(parts[at])
        self._pieces.update(zip(parts, map(_packed, guesses)))

    def _learn(self, words: list[str]) -> None:
        """Encode words that aren't remembered yet, many at once."""
        special, split = self._special, self._special_pattern
        cut = [
            [x for s in split.split(w) for x in ([s] if s in special else self._parts(s))] if split and split.search(w) else self._parts(w)
            for w in words
        ]
        pieces = self._pieces
        self._learn_parts(list(set(chain.from_iterable(cut)).difference(pieces)))
        self._words.update({w: b"".join([pieces[p] for p in parts]) for w, parts in zip(words, cut)})

    def decode(self, ids: bytes) -> str:
        """The text that decoding ``ids`` gives, special tokens included."""
        return " ".join([self._names[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def encode_batch(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append((text or "").replace("\n", " ").split(" "))
            size += len(text or "")
            if size > GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        known = self._words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self._pieces = {t: _packed([i]) for t, i in self._special.items()}
        self._learn(list(set(chain.from_iterable(group)).difference(known)))
        for words in group:
            yield b"".join(map(known.__getitem__, words))


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def word_encoder(tokenizer_json: str, guess: bool = True) -> WordEncoder:
    """This process's encoder for a tokenizer, with what it remembers."""
    key = tokenizer_json, guess
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
        _ENCODERS[key] = WordEncoder(*key)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids``, the tokens of ``text`` as little-endian unsigned 32-bit integers, and ``decoded``,
    what decoding them gives.

    A null text counts as an empty one, which has no tokens. Other columns are kept; columns named
    ``ids`` or ``decoded`` are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    @arrow_udf("ids binary, decoded string")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_json)
        ids = list(encoder.encode_batch(texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.string())], ["ids", "decoded"]
        )

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "decoded")]
    return docs.select(*kept, encoded(F.col("text")).alias("ids")).select(*kept, "ids.ids", "ids.decoded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of the text they decode to."""
    encoded = encode_documents(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
