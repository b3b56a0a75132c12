"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize


def _attach_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """One star step: link each node's larger (or smaller) neighbours to its least neighbour.

    The least neighbour is found by a grouped minimum and joined back, so that a node with very many
    neighbours is never gathered in one task.
    """
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if upwards else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if upwards:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of an edge (``a``, ``b``).

    Alternating star steps shrink every component to a star around its least node within a number of
    rounds that grows with the logarithm of its size. Edges from a node to itself are left out.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    known = None
    while True:
        edges = materialize(_attach_to_least(_attach_to_least(edges, True), False), "edges")
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        known = state
