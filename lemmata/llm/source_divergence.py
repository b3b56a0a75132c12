"""How far the sources of each language differ in their vocabulary, exactly and without comparing them pair by pair.

Most terms are absent from most sources. The distance of two sources is what it would be if no term occurred in
either, plus a correction for each term that occurs in one, plus a correction for each that occurs in both. The
last kind is summed over a frequent-pattern tree: each term is a path of (source, share) nodes, most frequent
source first. Terms that begin alike share nodes, so each pair of a node and one above it is computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize, read_documents
from lemmata.session import sized_broadcast

# Shares are whole parts of this.
WHOLE = 1_000_000_000
# Distinct terms that a task counts before it passes them on, and cells of a tree that it builds at once.
COUNTED_TERMS = 400_000
TREE_CELLS = 4_000_000

# Terms are runs of ASCII letters and non-ASCII characters, with A-Z read as a-z; all other bytes become spaces.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and texts holding it, by language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in found.items():
            n = len(occurrences)
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            counts = (pa.array(map(c.__getitem__, occurrences), pa.int64()) for c in (occurrences, docs))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms, *counts],
                ["lang", "source", "term", "n", "docs"],
            )
        found.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.encode().translate(_TERM_BYTES).split()
            occurrences, docs = found.setdefault((lang, source), (Counter(), Counter()))
            before = len(occurrences)
            occurrences.update(terms)
            docs.update(set(terms))
            size += len(occurrences) - before
            if size > COUNTED_TERMS:
                yield from counted()
                size = 0
    yield from counted()


def _distance(p, q):
    """Squared difference of two shares over their sum, rounded down; for numpy arrays."""
    return (p - q) * (p - q) // (p + q)


def pair_corrections(places: np.ndarray, source: np.ndarray, share: np.ndarray, absent: np.ndarray, copies: np.ndarray):
    """Sum, over terms that two sources share, of what their common occurrence adds to the two sources' distance.

    Row i holds the nodes from ``places[i]`` up to ``places[i + 1]``, stands for ``copies[i]`` terms, and rows are
    sorted. Returns the two sources and the sum, for each pair that shares a term.
    """
    depth = np.diff(places)
    rows, deepest = len(depth), int(depth.max(initial=0))
    column = np.arange(len(source)) - np.repeat(places[:-1] - places[0], depth)
    row = np.repeat(np.arange(rows), depth)
    names = np.full((rows + 1, deepest, 2), -1, np.int64)
    names[row + 1, column, 0], names[row + 1, column, 1] = source, share
    # A node is new in a row unless the row begins like the one before up to there.
    new = ~np.logical_and.accumulate((names[1:] == names[:-1]).all(axis=2), axis=1)[row, column]
    number = np.zeros((rows, deepest), np.int64)
    number[row[new], column[new]] = np.arange(new.sum())
    number = np.maximum.accumulate(number, axis=0)
    times = np.zeros(int(new.sum()), np.int64)
    np.add.at(times, number[row, column], copies[row])
    above = np.where(column[new] > 0, number[row[new], column[new] - 1], -1)
    source, share, absent = source[new], share[new], absent[new]
    node, other = np.arange(len(source)), above
    sums: list[tuple[np.ndarray, np.ndarray]] = []
    width = int(source.max(initial=0)) + 1
    while True:
        node, other = node[other >= 0], other[other >= 0]
        if not len(node):
            break
        p, q, p0, q0 = share[node], share[other], absent[node], absent[other]
        value = times[node] * (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0))
        sums.append((source[other] * width + source[node], value))
        other = above[other]
    pairs, which = np.unique(np.concatenate([s[0] for s in sums] or [np.empty(0, np.int64)]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    if sums:
        np.add.at(total, which, np.concatenate([s[1] for s in sums]))
    return pairs // width, pairs % width, total


def _tree_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The corrections of sorted term rows (``lang``, ``path``, ``copies``), one tree for each language and batch."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        edges = [i for i in range(len(langs)) if not i or langs[i] != langs[i - 1]] + [len(langs)]
        paths, copies = batch.column(1), batch.column(2).to_numpy()
        places = paths.offsets.to_numpy().astype(np.int64)
        nodes = [paths.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)]
        for begin, end in zip(edges, edges[1:]):
            step = max(1, TREE_CELLS // max(1, int(np.diff(places[begin : end + 1]).max(initial=1))))
            for first in range(begin, end, step):
                last = min(end, first + step)
                part = slice(places[first], places[last])
                a, b, value = pair_corrections(places[first : last + 1], *(x[part] for x in nodes), copies[first:last])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[first]] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(value)], ["lang", "a", "b", "value"]
                )


def _share(count: Column | str, all_: str, terms: str) -> Column:
    """1 + the smoothed share of a term, in whole parts; decimals keep large counts exact."""
    count = F.col(count) if isinstance(count, str) else count
    parts = (count + 2).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", parts, (F.col(all_) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def _distance_of(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses most.

    Terms count if at least ``least_docs`` texts of the language hold them. ``part`` is 'pair' (``item`` is another
    source, ``value`` its distance) or 'term' (``item`` is one of the ``top_terms`` terms whose share is above the
    language's, ``value`` its part of the distance). ``rank`` starts at 1 with the greatest value; ties are ordered
    by item. Null texts, languages and sources count as empty strings. A source without terms is compared too; in a
    language without terms all distances are 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    used = by_source.withColumn("in_docs", in_docs).where(F.col("in_docs") >= least_docs).drop("docs", "in_docs")
    used = materialize(used, "source-terms")

    terms = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_all"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["all", "terms", "lang_all"])
    )
    by_use = Window.partitionBy("lang").orderBy(F.desc("all"), "source")
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), "all", "terms"))
    sources = materialize(sources.withColumn("no", F.row_number().over(by_use).cast("long")).withColumn("absent", absent), "sources")

    shares = used.join(sized_broadcast(sources), ["lang", "source"]).withColumn("share", _share("n", "all", "terms"))
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("no", "share", "absent"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("copies"))
    common = (
        paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
        .mapInArrow(_tree_sums, "lang string, a bigint, b bigint, value bigint")
    )
    # What a term adds where only one of the two sources has it, for all terms of equal share at once.
    other = sources.select("lang", F.col("no").alias("b"), F.col("absent").alias("other"))
    single = (
        shares.groupBy("lang", "no", "share", "absent").agg(F.count(F.lit(1)).alias("copies"))
        .join(sized_broadcast(other), "lang").where("no <> b")
        .select(
            "lang", F.least("no", "b").alias("a"), F.greatest("no", "b").alias("b"),
            (F.col("copies") * (_distance_of("share", "other") - _distance_of("absent", "other"))).alias("value"),
        )
    )
    neither = (
        sources.select("lang", F.col("no").alias("a"), "absent", "terms").join(sized_broadcast(other), "lang").where("a < b")
        .select("lang", "a", "b", F.coalesce(F.col("terms") * _distance_of("absent", "other"), F.lit(0)).alias("value"))
    )
    pairs = neither.unionByName(single).unionByName(common).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    names = sized_broadcast(sources.select("lang", "no", "source"))
    pairs = (
        pairs.select("lang", "value", F.col("p.a").alias("no"), F.col("p.b").alias("other"))
        .join(names, ["lang", "no"])
        .join(names.select("lang", F.col("no").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    over = (
        shares.join(terms, ["lang", "term"]).withColumn("usual", _share("lang_n", "lang_all", "terms")).where("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance_of("share", "usual").alias("value"))
    )
    return pairs.unionByName(over.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of the documents, and each source's most overused terms."""
    return source_divergence(read_documents(spark, data_dir))
