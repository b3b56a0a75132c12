"""Packaging rows into one JSON object per group, in key order.

A reply object is built in two levels: members are serialized and joined in
chunks of consecutive positions, in parallel, and the chunks are then
concatenated per group. No single task serializes a large group member by
member, and only the finished chunks meet in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lemmata.operators.numbering import number_within_groups

CHUNK = 4096


def json_member(key: Column, value: Column) -> Column:
    """``"key":value`` as JSON text (a null value becomes JSON null)."""
    return _strip_braces(F.to_json(F.create_map(key.cast("string"), value)))


def _strip_braces(obj: Column) -> Column:
    return F.regexp_extract(obj, r"(?s)^\{(.*)\}$", 1)


def json_objects(
    df: DataFrame,
    group: Sequence[str],
    position: str,
    key: Column,
    value: Column,
    *,
    count_name: str | None = None,
) -> DataFrame:
    """One row per ``group``: ``body``, a JSON object of (key, value) members in ``position`` order.

    ``position`` is a gap-free 0-based integer within each group. With
    ``count_name``, the number of members is returned too.
    """
    members = df.select(
        *group,
        F.col(position).alias("_pos"),
        json_member(key, value).alias("_m"),
    )
    chunks = members.groupBy(*group, F.floor(F.col("_pos") / CHUNK).alias("_chunk")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_m"))), lambda x: x["_m"]), ","
        ).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = chunks.groupBy(*group).agg(
        F.concat(
            F.lit("{"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_s"))), lambda x: x["_s"]), ","),
            F.lit("}"),
        ).alias("body"),
        F.sum("_n").alias("_count"),
    )
    cols = [*group, "body"]
    if count_name:
        cols = [*group, F.col("_count").alias(count_name), "body"]
    return out.select(*cols)


def json_objects_by_key(
    df: DataFrame, group: Sequence[str], order: Column, key: Column, value: Column
) -> DataFrame:
    """As :func:`json_objects`, ordering members by ``order`` (unique within a group)."""
    g = F.struct(*group)
    keyed = df.select(*group, g.alias("_g"), order.alias("_order"), key.alias("_key"), value.alias("_value"))
    numbered = number_within_groups(keyed, "_g", "_order", "_pos")
    return json_objects(numbered, group, "_pos", F.col("_key"), F.col("_value"))
