"""Exact similarity join of documents on their word shingles.

Documents are linked when ``100 * intersection >= percent * union`` of their shingle sets. Candidates
share a key of ``shingle_sets.signatures``, which loses no such pair, and are verified on their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lemmata.llm.components import connected_components
from lemmata.llm.shingle_sets import SKETCH_WORDS, all_sets, signatures, sketch_difference, sketches, whole_sketches
from lemmata.llm.tables import materialize, read_documents
from lemmata.session import fits_broadcast, sized_broadcast

PARTS = [f"bits{i}" for i in range(SKETCH_WORDS)]
SIGNED = f"struct<n_shingles:bigint,sketch:struct<{','.join(f'{p}:bigint' for p in PARTS)}>,whole:binary>"

# Rounds that link each document with the likeliest hub of its buckets before pairs are compared.
STAR_ROUNDS = 3
# Pairs to compare for each document of a bucket beyond which its key is replaced by more telling ones.
# To compare two sketches takes some ten nanoseconds, and to find a document's finer keys some ten microseconds.
COSTLY_PAIRS = 1000
# Costly keys that are sent to every executor at once; more are handled in blocks.
BROADCAST_KEYS = 1_000_000
# Sketches up to this number (about 10 MB) are sent to every executor rather than shuffled with the pairs.
BROADCAST_SKETCHES = 100_000


def _sign(size: int):
    """A column function: the number of a text's shingles, their sketch and their whole sketch."""

    @arrow_udf(SIGNED)
    def sign(texts: pa.Array) -> pa.Array:
        bits = pa.struct([(p, pa.int64()) for p in PARTS])
        kind = pa.struct([("n_shingles", pa.int64()), ("sketch", bits), ("whole", pa.binary())])
        out = []
        for _, sets in all_sets(texts, size):
            sketch = pa.StructArray.from_arrays([pa.array(x) for x in sketches(sets).view(np.int64).T.copy()], fields=list(bits))
            parts = [pa.array(sets.sizes, pa.int64()), sketch, whole_sketches(sets)]
            out.append(pa.StructArray.from_arrays(parts, fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return sign


def _keys(size: int, percent: int, costly: Broadcast | None = None):
    """A column function: a text's keys, or those that take the place of its costly ones."""

    @arrow_udf("array<bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        out = []
        for _, sets in all_sets(texts, size):
            of, keys = signatures(sets, percent, None if costly is None else costly.value)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(len(sets.sizes) + 1))
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return keys_of


def _least_difference(a: str, b: str) -> Column:
    """Shingles that only one of two documents has, at least: the bits in which their sketches differ."""
    bits = [F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARTS]
    return sum(bits[1:], bits[0])


def _may_link(percent: int, a: str = "_a", b: str = "_b") -> Column:
    """Whether the sketches and sizes of two documents allow them to be similar."""
    most = (100 - percent) * (F.col(f"n_shingles{a}") + F.col(f"n_shingles{b}"))
    return (100 + percent) * _least_difference(f"sketch{a}", f"sketch{b}") <= most


def _near(percent: int):
    """A column function: whether two whole sketches allow their texts, with so many shingles in all, to be similar."""

    @arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, shingles: pa.Array) -> pa.Array:
        out = []
        for x, y, both in zip(a, b, shingles.to_pylist(), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            out.append((100 + percent) * sketch_difference(x, y) <= (100 - percent) * both)
        return pa.array(out, pa.bool_())

    return near


def _linked(size: int, percent: int):
    """A column function: whether two texts are similar."""

    def sets_of(texts: pa.Array) -> list[np.ndarray]:
        return [s.shingle[a:b] for _, s in all_sets(texts, size) for a, b in zip(s.starts[:-1], s.starts[1:], strict=True)]

    @arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(sets_of(a), sets_of(b), strict=True):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    return linked


def likeliest_hubs(placed: DataFrame, turn: int) -> DataFrame:
    """For each node (``a``), the hub (``b``) that it shares most buckets with, if they aren't connected.

    ``placed`` has the ``key``, ``node`` and ``root`` of each bucket's nodes; the hub of a bucket depends on ``turn``.
    A node of a large group meets many hubs, but only one of them is returned.
    """
    order = F.xxhash64("node", F.lit(turn))
    hubs = placed.groupBy("key").agg(F.min_by("node", order).alias("b"), F.min_by("root", order).alias("root_b"))
    met = placed.join(hubs, "key").where("root <> root_b").groupBy(F.col("node").alias("a"), "b").agg(F.count("key").alias("keys"))
    return met.groupBy("a").agg(F.max_by("b", F.struct("keys", "b")).alias("b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``group``, equal for documents that links connect.

    Words are runs of anything but ASCII white space, with A-Z read as a-z; a shingle is ``size`` of
    them, or all of a shorter text. Null and blank texts have no shingles; they are linked with nothing,
    and their ``group`` is null. Equal texts are one node of the graph, so copies are never paired.
    Columns named ``n_shingles`` or ``group`` are replaced.

    Most documents of a group are linked by a few rounds that compare each with one hub of its buckets.
    Then all that share a bucket and aren't connected yet are compared, so no link is lost.
    """
    docs = docs.drop("n_shingles", "group")
    node = F.xxhash64("text")
    signed = materialize(
        docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), node.alias("node"), _sign(size)("text").alias("s"))
        .select("row", "node", "s.*"),
        "signatures",
    )

    texts = docs.select(node.alias("node"), "text")

    def texts_of(nodes: DataFrame) -> DataFrame:
        # Where the nodes' numbers fit a checked broadcast, only their texts are shuffled.
        nodes = sized_broadcast(nodes.distinct())
        return texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])

    repeated = materialize(signed.groupBy("node").count().where("count > 1").select("node"), "repeated")
    different = texts.join(sized_broadcast(repeated), "node", "left_anti").union(texts_of(repeated))

    def keyed_by(keys) -> DataFrame:
        return different.select("node", F.explode(keys("text")).alias("key"))

    # A document has hundreds of keys, most of them its own. They are computed twice rather than stored.
    # Each text is there once, so a key's count tells whether texts share it, and no node is shuffled with it.
    keyed = keyed_by(_keys(size, percent))
    shared = keyed.groupBy("key").count().where("count > 1")
    shared = sized_broadcast(materialize(shared.select("key"), "shared-keys"))
    buckets = materialize(keyed.join(shared, "key", "left_semi").distinct(), "buckets")
    marks = signed.drop("row").join(buckets.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    marks = materialize(marks, "sketches")
    wholes = marks.select("node", "n_shingles", "whole")
    marks = marks.drop("whole")
    if fits_broadcast(marks, BROADCAST_SKETCHES):
        marks = F.broadcast(marks)

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        # The short sketches of long texts are full and rule out little. Texts only follow where whole ones match too.
        pairs = pairs.join(wholes.toDF("a", "n_a", "whole_a"), "a").join(wholes.toDF("b", "n_b", "whole_b"), "b")
        pairs = materialize(pairs.where(_near(percent)("whole_a", "whole_b", F.col("n_a") + F.col("n_b"))).select("a", "b"), name)
        texts = texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return materialize(both.where(_linked(size, percent)("text_a", "text_b")).select("a", "b"), f"{name}-linked")

    placed = buckets.withColumn("root", F.col("node"))
    roots = marks.sparkSession.createDataFrame([], "node bigint, root bigint")
    for turn in range(STAR_ROUNDS):
        stars = likeliest_hubs(placed, turn)
        sketched = stars.join(marks.toDF("a", "n_shingles_a", "sketch_a"), "a").join(marks.toDF("b", "n_shingles_b", "sketch_b"), "b")
        links = verified(sketched.where(_may_link(percent)).select("a", "b"), f"star-{turn}")
        if links.isEmpty():
            break
        roots = connected_components(roots.toDF("a", "b").union(links))
        placed = buckets.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
        placed = materialize(placed, "placed")

    def mixed(rows: DataFrame) -> DataFrame:
        """Buckets whose documents aren't all connected yet, their commonest root and their open pairs."""
        held = rows.groupBy("key", "root").agg(F.count("node").alias("n")).groupBy("key").agg(
            F.max_by("root", "n").alias("common"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("connected")
        )
        return held.withColumn("pairs", F.expr("(n * n - connected) div 2")).where("pairs > 0").select("key", "common", "n", "pairs")

    def unconnected(rows: DataFrame, buckets: DataFrame) -> DataFrame:
        """Pairs that share a bucket but no root and may be similar. One lies outside the bucket's commonest root."""
        held = rows.join(buckets.select("key", "common"), "key").join(marks, "node")
        a, b = (held.select("key", "common", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n_shingles", "sketch")]) for x in "ab")
        once = (F.col("root_b") == F.col("common")) | (F.col("node_a") < F.col("node_b"))
        pairs = a.where("root_a <> common").join(b, ["key", "common"])
        return pairs.where((F.col("root_a") != F.col("root_b")) & once & _may_link(percent)).select(
            F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")
        )

    # Many documents share a bucket without being similar where they have a passage in common.
    open_buckets = materialize(mixed(placed), "open-buckets")
    is_costly = F.col("pairs") > COSTLY_PAIRS * F.col("n")
    costly = open_buckets.where(is_costly).select("key")
    blocks = -(-costly.count() // BROADCAST_KEYS)
    refined = placed.select("node", "key").limit(0)
    for block in range(blocks):
        own = costly.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toPandas()["key"].to_numpy(np.int64)
        known = docs.sparkSession.sparkContext.broadcast(np.sort(own.view(np.uint64)))
        refined = refined.union(keyed_by(_keys(size, percent, known)))
    refined = materialize(refined.distinct().join(placed.select("node", "root").distinct(), "node"), "refined")
    rest = unconnected(placed, open_buckets.where(~is_costly)).union(unconnected(refined, mixed(refined)))
    last = verified(rest.distinct(), "rest")
    roots = connected_components(roots.toDF("a", "b").union(last))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("group")
    return signed.select("row", "node", "n_shingles").join(roots, "node", "left").select("row.*", "n_shingles", group)


def drop_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that ``similar_documents`` finds, the one with the least ``doc_id``.

    Rows without words are in no group and all stay. Of a row that is repeated with equal id and text,
    one stays. Documents without an id stay only where their group has no other.
    """
    key = F.xxhash64("doc_id", "text").alias("__doc")
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    found = similar_documents(docs.select("doc_id", "text", key), size, percent).where("group is not null")
    found = materialize(found.select("doc_id", "__doc", "group"), "groups")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__doc")).alias("best")
    copies = found.groupBy("__doc").agg(F.count(F.lit(1)).alias("__n"))
    kept = materialize(found.groupBy("group").agg(best).select("best.__doc").join(copies, "__doc"), "kept")

    # Only rows that are repeated meet their copies; where the keys fit a checked broadcast, no other text is shuffled.
    rows = docs.where(has_words).withColumn("__doc", key)
    alone, repeated = (rows.join(sized_broadcast(kept.where(n).select("__doc")), "__doc", "left_semi") for n in ("__n = 1", "__n > 1"))
    first = F.row_number().over(Window.partitionBy("__doc").orderBy("__doc"))
    repeated = repeated.withColumn("__n", first).where("__n = 1")
    return alone.select(docs.columns).union(repeated.select(docs.columns)).union(docs.where(~has_words))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least id of the documents that near-copy links connect it with."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = materialize(similar_documents(docs, size=4, percent=85), "groups")
    least = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
