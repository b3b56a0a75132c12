"""Score texts with an n-gram model that is counted over the whole corpus.

The model is a weighted automaton. A state is a context that the training texts have; it has an arc for
each word seen after it and one failure arc to the next shorter context, down to the root, where every
word has an arc. A text's score is the sum of the logarithms met on its way from left to right.

No task holds the whole automaton. Texts are dealt over blocks; a block learns the corpus-wide counts of
its own n-grams only, and these make up all states and arcs that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.llm.tables import read_documents
from lemmata.llm.words import SPACED, hashed_words, mix

# Bytes of text in a block, and in what one slice of the n-grams stems from.
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 32 << 20
# The share that a failure arc keeps for the shorter context.
FAILURE_WEIGHT = 0.7
END = np.uint64(0x5BD1E995A2F1C3D7)

SLICED = "slice int, block int, keys binary, counts binary"
SCORES = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text closed by an end token, and where each text starts."""
    tokens, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for words in hashed_words(texts, SPACED):
        tokens.append(np.insert(words.hashes, words.starts[1:], END))
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def ngrams(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the 1- to ``order``-grams that end at each token; before a text stand end tokens."""
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys, key = [tokens], tokens
    for n in range(1, order):
        before = np.full(len(tokens), END)
        before[n:] = tokens[: max(len(tokens) - n, 0)]
        before[place < n] = END
        key = mix(key + mix(before + np.uint64(n)))
        keys.append(key)
    return keys


def _counted(texts: pa.Array, train: np.ndarray, order: int):
    tokens, starts = token_stream(texts)
    keys = ngrams(tokens, starts, order)
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.tile(np.repeat(train, np.diff(starts)), order), len(known)).astype(np.int64)
    return starts, known, at.reshape(order, -1), counts


def _one(column: pa.ChunkedArray) -> pa.Array:
    column = column.combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _flags(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=bool)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences with equal bytes side by side, which Spark's shuffle compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def _cuts(known: np.ndarray, slices: int) -> list[int]:
    """Where each slice of the key space starts in sorted keys."""
    edges = np.array([round(k * 2**64 / slices) for k in range(1, slices)], np.uint64)
    return [0, *np.searchsorted(known, edges).tolist(), len(known)]


def _count_block(slices: int, order: int):
    """A block's distinct n-grams with their counts in its training texts, cut into slices by key."""

    def count(table: pa.Table) -> pa.Table:
        _, known, _, counts = _counted(_one(table["text"]), _flags(table["train"]), order)
        cuts = _cuts(known, slices)
        block = table["block"][0].as_py()
        rows = [
            {"slice": k, "block": block, "keys": _packed(known[a:b]), "counts": counts[a:b].astype("<u4").tobytes()}
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if a < b
        ]
        kind = [("slice", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
        return pa.Table.from_pylist(rows, pa.schema(kind))

    return count


def _add_up_slice(table: pa.Table) -> pa.Table:
    """For each block its n-grams' counts over all blocks, in their order; 0 where the block's own count is all."""
    parts = [_unpacked(x) for x in table["keys"].to_pylist()]
    keys = np.concatenate(parts)
    own = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").astype(np.int64)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.add.reduceat(own[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    totals[totals == own] = 0
    cuts = np.cumsum([0] + [len(x) for x in parts]).tolist()
    rows = [
        {"slice": k, "block": block, "totals": totals[a:b].astype("<i8").tobytes()}
        for k, block, a, b in zip(table["slice"].to_pylist(), table["block"].to_pylist(), cuts[:-1], cuts[1:], strict=True)
    ]
    return pa.Table.from_pylist(rows, pa.schema([("slice", pa.int32()), ("block", pa.int32()), ("totals", pa.binary())]))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts[:-1])


def _score_block(n_tokens: int, n_distinct: int, slices: int, order: int, failure: float):
    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        kept = docs.drop_columns(["text", "train", "block"])
        if not docs.num_rows:
            return pa.table({**{c: kept[c] for c in kept.column_names}, **{n: pa.array([], t) for n, t in SCORES}})
        starts, known, at, counts = _counted(_one(docs["text"]), _flags(docs["train"]), order)
        cuts = _cuts(known, slices)
        for k, total in zip(totals["slice"].to_pylist(), totals["totals"].to_pylist(), strict=True):
            total = np.frombuffer(total, "<i8")
            counts[cuts[k] : cuts[k + 1]] = np.where(total > 0, total, counts[cuts[k] : cuts[k + 1]])
        end = counts[np.searchsorted(known, END)]  # as many as training texts, each of which starts once
        seen = counts[at[0]]
        base = (seen + 1) / (n_tokens + n_distinct + 1)
        chance = base
        for n in range(1, order):
            # The state is the context before the token; where no training text has it, the failure arc is free.
            context = np.concatenate([[end], counts[at[n - 1]][:-1]])
            context[starts[:-1]] = end
            arc = counts[at[n]] / np.maximum(context, 1)
            chance = np.where(context > 0, (1 - failure) * arc + failure * chance, chance)
        n_known = _sums((seen > 0).astype(np.int64), starts)
        found = [np.diff(starts), n_known, _sums(np.log10(base), starts), _sums(np.log10(chance), starts)]
        for (name, kind), values in zip(SCORES, found, strict=True):
            kept = kept.append_column(name, pa.array(values, kind))
        return kept

    return score


def _distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(token_stream(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": pa.array(tokens.view(np.int64)), "n": pa.array(counts, pa.int64())})


def score_texts(docs: DataFrame, train: Column, order: int = 2, failure: float = FAILURE_WEIGHT) -> DataFrame:
    """Score every ``text`` with an n-gram model of the texts for which ``train`` is true.

    Tokens are runs of anything but ASCII white space with A-Z read as a-z, then one end token; a null text
    has the end token alone. Adds ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (log10 by add-one unigrams) and ``score`` (log10 by the model); ``text`` is
    dropped, other columns are kept, and those with the added names are replaced.
    """
    spark = docs.sparkSession
    added = [*(name for name, _ in SCORES), "train_tokens"]
    names = [c for c in docs.columns if c not in ("text", *added)]
    train = F.coalesce(train, F.lit(False))
    each = docs.where(train).select("text").mapInArrow(_distinct_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    n_distinct, n_tokens = each.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, slices = size // BLOCK_BYTES + 1, size // SLICE_BYTES + 1
    dealt = docs.select(
        F.struct(*names).alias("row"),
        "text",
        train.alias("train"),
        F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]), F.lit(blocks)).cast("int").alias("block"),
    )
    counted = dealt.groupBy("block").applyInArrow(_count_block(slices, order), SLICED)
    totals = counted.groupBy("slice").applyInArrow(_add_up_slice, "slice int, block int, totals binary")
    schema = T.StructType([dealt.schema["row"]]).add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score_block(n_tokens, n_distinct, slices, order, failure), schema
    )
    return scored.select("row.*", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of those that aren't held out.

    A document is held out if the CRC-32 of its id leaves 2 when divided by 7; a missing id counts as empty.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = read_documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))
