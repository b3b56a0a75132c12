"""Numbering rows within groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group
in a single task, which fails when one group holds a large share of the
table. Here rows are range-partitioned on ``(g, k)`` so that a large group
spans many partitions. Each row's position within its partition comes from
``monotonically_increasing_id`` after a sort within partitions. A small table
of per-partition group counts then gives each (partition, group) its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lemmata.session import checkpoint_root

_ROW_BITS = 33


def number_within_groups(df: DataFrame, group: str, order: str, name: str = "row_no") -> DataFrame:
    """Add ``name``: 0-based position of each row within ``group`` by ascending ``order``.

    ``df`` must be unique on ``(group, order)``, and neither may be null.
    Numbering is dense and gap-free. The numbering is computed on the key
    columns only, then joined back to ``df`` on both keys.
    """
    keys = (
        df.select(group, order)
        .repartitionByRange(group, order)
        .sortWithinPartitions(group, order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select(
            group,
            order,
            F.shiftright("_mid", _ROW_BITS).alias("_pid"),
            F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_idx"),
        )
    )
    # Both uses below must see the same partitions, so the keys are written once.
    checkpoint_root(df.sparkSession)
    keys = keys.checkpoint()
    # At most one row per (partition, group): its first index and row count.
    spans = keys.groupBy("_pid", group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = keys.join(spans, ["_pid", group]).select(
        group, order, (F.col("_offset") + F.col("_idx") - F.col("_first")).alias(name)
    )
    return df.join(numbered, [group, order])
