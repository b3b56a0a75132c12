"""Find and remove passages of benchmark texts in training documents.

The benchmark's word windows are hashed into a set that every executor holds. Each document's own
windows are looked up in it; a hit counts once all its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lemmata.llm.tables import materialize, read_documents
from lemmata.llm.words import ALPHANUMERIC, hashed_words, windows

# Most benchmark windows that executors hold at once (about 100 bytes each). A larger benchmark is
# searched for part by part.
MAX_WINDOWS = 500_000

MATCHES = "struct<n_words:bigint,spans:array<struct<begin:int,end:int>>,bytes:array<struct<begin:int,end:int>>,items:array<string>>"


class Index(NamedTuple):
    """Windows of one length: sorted hashes, the words of each window, and the item it stems from."""

    size: int
    hashes: np.ndarray
    words: np.ndarray
    items: np.ndarray


def index_benchmark(texts: list[str | None], size: int) -> list[Index]:
    """All windows of ``size`` words; a text with fewer words is one window, one without words none."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for part in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC):
        counts = part.counts
        for n in sorted({size} | set(counts[(counts > 0) & (counts < size)].tolist())):
            hashes, whole = windows(part, n)
            of = part.text_of_word[: len(hashes)]
            at = np.flatnonzero(whole & ((counts[of] == n) | (n == size)))
            found.setdefault(n, []).append((hashes[at], part.hashes[at[:, None] + np.arange(n)], part.first_text + of[at]))
    out = []
    for n, parts in sorted(found.items()):
        hashes, words, items = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        if len(order):
            out.append(Index(n, hashes[order], words[order], items[order]))
    return out


def _hits(part, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """First words of the document windows that the index holds, each with the items that have it."""
    hashes, whole = windows(part, index.size)
    low = np.searchsorted(index.hashes, hashes, "left")
    known = np.flatnonzero(whole & (index.hashes[np.minimum(low, len(index.hashes) - 1)] == hashes))
    low = low[known]
    many = np.searchsorted(index.hashes, hashes[known], "right") - low
    at = np.repeat(known, many)
    entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    same = (part.hashes[at[:, None] + np.arange(index.size)] == index.words[entry]).all(axis=1)
    return at[same], index.items[entry[same]]


def _matcher(indexes, names: list[str | None]):
    """A column function: text to its word count, merged hit spans (in words and bytes) and hit items."""

    def rows(texts: pa.Array) -> Iterator[dict]:
        for part in hashed_words(texts, ALPHANUMERIC):
            found = [(*_hits(part, index), index.size) for index in indexes.value]
            hit = np.zeros(len(part.hashes) + 1, dtype=np.int64)
            for at, _, size in found:
                np.add.at(hit, at, 1)
                np.add.at(hit, at + size, -1)
            covered = np.cumsum(hit)[:-1] > 0
            text = part.text_of_word
            opens, closes = covered.copy(), covered.copy()
            opens[1:] &= ~covered[:-1] | (text[1:] != text[:-1])
            closes[:-1] &= ~covered[1:] | (text[1:] != text[:-1])
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
            spans: dict[int, list[tuple[int, int]]] = {}
            for a, b in zip(opens.tolist(), closes.tolist(), strict=True):
                spans.setdefault(int(text[a]), []).append((a, b))
            items: dict[int, set[int]] = {}
            for at, item, _ in found:
                pairs = np.unique(np.stack([text[at], item]), axis=1) if len(at) else np.empty((2, 0), np.int64)
                for t, i in pairs.T.tolist():
                    items.setdefault(t, set()).add(i)
            for t, n in enumerate(part.counts.tolist()):
                first = int(part.starts[t])
                own = spans.get(t, [])
                yield {
                    "n_words": n,
                    "spans": [{"begin": a - first, "end": b + 1 - first} for a, b in own],
                    "bytes": [{"begin": int(part.begin[a]), "end": int(part.end[b])} for a, b in own],
                    "items": sorted({names[i] for i in items.get(t, ()) if names[i] is not None}),
                }

    @arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        kind = pa.struct([("n_words", pa.int64()), ("spans", span), ("bytes", span), ("items", pa.list_(pa.string()))])
        return pa.array(list(rows(texts)), kind)

    return matches


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add ``matches``: the document's words, its spans that occur in the benchmark, and the items' ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read as a-z. ``size``
    consecutive words that a benchmark text has too are a hit; a shorter benchmark text is hit as a
    whole. ``spans`` are the merged hits, first word and end, and ``bytes`` the same in UTF-8 bytes.
    Null texts have no words and no hits; benchmark texts without an id are searched for but not
    listed. ``docs`` keeps its rows and other columns; a column named ``matches`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    # An item has fewer windows than characters, so this bounds what a part can hold.
    total = items.agg(F.sum(F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    parts = -(-total // max_windows) or 1
    docs = docs.drop("matches")
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        indexes = docs.sparkSession.sparkContext.broadcast(index_benchmark([r.text for r in rows], size))
        found = _matcher(indexes, [r.item for r in rows])(F.col("text"))
        if parts == 1:
            return docs.withColumn("matches", found)
        docs = materialize(
            docs.withColumn("matches", found if k == 0 else _joined(F.col("matches"), found)), "benchmark-matches"
        )
    return docs


def _joined(a, b):
    """Matches of two parts of the benchmark as one, with overlapping spans merged."""

    def merged(spans: str):
        both = F.array_sort(F.concat(a[spans], b[spans]))
        empty = F.array().cast("array<struct<begin:int,end:int>>")

        def add(done, x):
            last = F.element_at(done, -1)
            touches = (F.size(done) > 0) & (x["begin"] <= F.try_element_at(done, F.lit(-1))["end"])
            longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], x["end"]).alias("end"))
            return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
                F.concat(done, F.array(x))
            )

        return F.aggregate(both, empty, add)

    return F.struct(
        a["n_words"].alias("n_words"),
        merged("spans").alias("spans"),
        merged("bytes").alias("bytes"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` without what it shares with the benchmark.

    Each hit span is cut from the text, or with ``whole_documents`` every document with a hit is
    left out. Other rows are returned as they are, null and empty texts included.
    """
    found = find_passages(docs, benchmark, size)
    spans = F.col("matches")["bytes"]
    if whole_documents:
        return found.where(F.size(spans) == 0).select(docs.columns)
    raw = F.col("text").cast("binary")
    ends = F.concat(F.array(F.lit(0)), spans["end"])
    begins = F.concat(spans["begin"], F.array(F.octet_length("text")))
    kept = F.zip_with(ends, begins, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    text = F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    return found.withColumn("text", text).select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark texts, and of how many items."""
    found = find_passages(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("matches.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select(
        "doc_id",
        "matches.n_words",
        hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (F.size("matches.spans") > 0).alias("contaminated"),
    )
