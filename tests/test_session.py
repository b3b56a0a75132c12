"""Size checks before a table is broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from lemmata.session import fits_broadcast, sized_broadcast


def test_row_and_byte_bounds(spark):
    rows = [("a", 1), ("bb", 2), (None, 3), ("", None)]
    df = spark.createDataFrame(rows, "s string, n long")
    # Data: 0 + 1 + 2 + 0 string bytes plus 8 bytes per long value, nulls included.
    assert fits_broadcast(df, 4, max_bytes=3 + 4 * 8)
    assert not fits_broadcast(df, 4, max_bytes=3 + 4 * 8 - 1)
    assert not fits_broadcast(df, 3)
    assert fits_broadcast(df.where(F.lit(False)), 0)


def test_long_strings_are_not_broadcast_under_a_row_bound(spark):
    wide = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("s"))
    assert fits_broadcast(wide, 10, max_bytes=10_000)
    assert not fits_broadcast(wide, 10, max_bytes=9_999)
    assert sized_broadcast(wide, 10) is not wide


def test_nested_values_are_sized_by_their_json(spark):
    df = spark.createDataFrame([(["ab", "c"],)], "a array<string>")
    assert fits_broadcast(df, 1, max_bytes=len('["ab","c"]'))
    assert not fits_broadcast(df, 1, max_bytes=len('["ab","c"]') - 1)
