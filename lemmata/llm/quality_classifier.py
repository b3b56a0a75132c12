"""A factorisation machine that scores texts for quality.

A text is a set of features: its hashed words, the ranges that its structure statistics fall into, and the
ranges of numeric metadata. The score is linear in the features and in the products of any two, whose
weights are inner products of short vectors. The sum over all pairs is taken in linear time: half of the
square of the sum less the sum of the squares, for each dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lemmata.llm.tables import read_documents
from lemmata.llm.words import SPACED, hashed_words, text_bytes, windows

WORD_BUCKETS = 1 << 16
# Ranges of each statistic; the last is for missing values.
RANGES = 24
#: Shares of bytes or words, and sizes on a logarithmic scale.
STATISTICS = ("words", "word_length", "distinct_words", "distinct_triples", "repeated_neighbours", "capitals", "symbols", "marks", "digits", "line_ends")
# Labelled documents that the model is fitted on.
LABELLED_ROWS = 12_000

_BYTE = np.arange(256)
_KINDS = {
    "capitals": (_BYTE >= 0x41) & (_BYTE <= 0x5A),
    "symbols": np.isin(_BYTE, list(b"#*$%&|<>@^~=_{}[]\\/")),
    "marks": np.isin(_BYTE, list(b"!?")),
    "digits": (_BYTE >= 0x30) & (_BYTE <= 0x39),
    "line_ends": _BYTE == 0x0A,
}


def _ranges(x: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as numbers of ranges, narrower towards 0."""
    return np.minimum(np.sqrt(np.clip(x, 0, 1)) * (RANGES - 1), RANGES - 2).astype(np.int64)


def _sizes(x: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + np.maximum(x, 0)), RANGES - 2).astype(np.int64)


def text_features(texts: pa.Array, metadata: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of consecutive texts and where each text's features start.

    The first features of a text are its statistics and metadata, always equally many; distinct word
    buckets follow.
    """
    data, offsets = text_bytes(texts)
    extra = [np.asarray(m.cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=float) for m in metadata]
    for words in hashed_words(texts, SPACED, lower=False):
        n = len(words.counts)
        rows = slice(words.first_text, words.first_text + n)
        edges = offsets[words.first_text : words.first_text + n + 1]
        part, edges = data[edges[0] : edges[-1]], edges - edges[0]
        size = np.maximum(np.diff(edges), 1)
        count = np.maximum(words.counts, 1)
        text = words.text_of_word

        def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
            order = np.lexsort((values, of))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(of[order]) != 0) | (np.diff(values[order]) != 0)
            return np.bincount(of[order][new], minlength=n)

        triples, whole = windows(words, 3)
        of_triple = text[: len(triples)][whole]
        same = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        columns = [
            _sizes(words.counts),
            _sizes(4 * np.bincount(text, words.end - words.begin, n) / count),
            _ranges(distinct(words.hashes, text) / count),
            _ranges(distinct(triples[whole], of_triple) / np.maximum(np.bincount(of_triple, minlength=n), 1)),
            _ranges(np.bincount(text[1:][same], minlength=n) / count),
        ]
        for kind in _KINDS.values():
            sums = np.concatenate([[0], np.cumsum(kind[part])])
            columns.append(_ranges((sums[edges[1:]] - sums[edges[:-1]]) / size))
        for values in extra:
            values = values[rows]
            columns.append(np.where(np.isfinite(values), _sizes(np.nan_to_num(values)), RANGES - 1))
        fixed = np.stack(columns, axis=1) + WORD_BUCKETS + RANGES * np.arange(len(columns))
        bucket = np.unique(text * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
        of = np.concatenate([np.repeat(np.arange(n), len(columns)), bucket // WORD_BUCKETS])
        features = np.concatenate([fixed.ravel(), bucket % WORD_BUCKETS])
        order = np.argsort(of, kind="stable")
        yield features[order], np.searchsorted(of[order], np.arange(n + 1))


class Model(NamedTuple):
    """``bias``, a weight for each feature and a vector for each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def inputs(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Statistics count fully; a text's words together count as much as one of them."""
        is_word = features < WORD_BUCKETS
        held = np.add.reduceat(is_word, starts[:-1])
        return np.where(is_word, 1 / np.sqrt(np.repeat(np.maximum(held, 1), np.diff(starts))), 1).astype(np.float32)

    def margins(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log-odds of each text, with the inputs and sums that its gradient needs."""
        x = self.inputs(features, starts)
        terms = self.vectors[features] * x[:, None]
        sums = np.add.reduceat(terms, starts[:-1])
        squares = np.add.reduceat((terms * terms).sum(axis=1), starts[:-1])
        linear = np.add.reduceat(self.weights[features] * x, starts[:-1])
        return self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, x, sums


def fit(texts: list[np.ndarray], labels: np.ndarray, n_features: int, rank: int = 8, epochs: int = 12, seed: int = 1) -> Model:
    """Fit by logistic loss with Adam steps on small batches. Without labels every score is one half."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    model = Model(np.log(share / (1 - share)), np.zeros(n_features, np.float32), rng.normal(0, 0.02, (n_features, rank)).astype(np.float32))
    values = np.concatenate([model.weights[:, None], model.vectors], axis=1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    step = 0
    for _ in range(epochs if len(labels) else 0):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            features = np.concatenate([texts[i] for i in batch])
            starts = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
            model = Model(model.bias, values[:, 0], values[:, 1:])
            margin, x, sums = model.margins(features, starts)
            error = ((1 / (1 + np.exp(-margin)) - labels[batch]) / len(batch)).astype(np.float32)
            of = np.repeat(np.arange(len(batch)), np.diff(starts))
            slope = (error[of] * x)[:, None]
            each = np.concatenate([slope, slope * (sums[of] - model.vectors[features] * x[:, None])], axis=1)
            at = np.argsort(features, kind="stable")
            used, begin = np.unique(features[at], return_index=True)
            gradient = np.add.reduceat(each[at], begin) + 1e-5 * values[used]
            step += 1
            first[used] = 0.9 * first[used] + 0.1 * gradient
            second[used] = 0.99 * second[used] + 0.01 * gradient**2
            values[used] -= 0.02 * (first[used] / (1 - 0.9**step)) / (np.sqrt(second[used] / (1 - 0.99**step)) + 1e-6)
    return Model(model.bias, values[:, 0].copy(), values[:, 1:].copy())


def _feature_lists(n_metadata: int):
    @arrow_udf("array<int>")
    def features(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        out = [
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found, pa.int32()))
            for found, starts in text_features(texts, list(metadata))
        ]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return features


def train_classifier(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), rows: int = LABELLED_ROWS) -> Model:
    """Fit on the texts of at most ``rows`` labelled documents, those whose ids have the least hashes.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; several labels of a document count by their mean, and
    null ones are left out.
    """
    each = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    chosen = each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
    lists = _feature_lists(len(metadata))("text", *metadata)
    sample = found.select("doc_id", "label", lists.alias("features")).toPandas().sort_values(["doc_id"], kind="stable")
    n_features = WORD_BUCKETS + RANGES * (len(STATISTICS) + len(metadata))
    return fit([np.asarray(x, dtype=np.int64) for x in sample["features"]], sample["label"].to_numpy(dtype=np.float32), n_features)


def quality_score(model: Model, text: Column, *metadata: Column) -> Column:
    """The probability, from 0 to 1, that a text's label is 1; null and empty texts have one too."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # its size is fixed by WORD_BUCKETS and the rank

    @arrow_udf("double")
    def score(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        found = [shared.value.margins(*part)[0] for part in text_features(texts, list(metadata))]
        return pa.array(1 / (1 + np.exp(-np.concatenate(found).astype(float))) if found else [], pa.float64())

    return score(text, *metadata)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that aren't held out.

    A document is held out if the CRC-32 of its id is a multiple of 5; a missing id counts as empty.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train_classifier(docs, labels, ("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
