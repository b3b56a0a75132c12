"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lemmata.session import work_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it from there.

    Later steps then neither repeat the work nor depend on executors that may be lost, and values
    such as ``monotonically_increasing_id`` keep what they were when written. The folder lies under
    ``spark.checkpoint.dir`` and may be deleted when the application has ended.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``rank``, from 0 without gaps in each ``group``, by ``order``, which must tell rows apart.

    Rows are sorted over all partitions and counted in each; the parts' totals then say where each part
    starts. A group of any size is so spread over as many tasks as its rows need.
    """
    parts = df.repartitionByRange(group, *order).withColumn("__part", F.spark_partition_id())
    rows = materialize(parts, name)
    totals = rows.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy(group, "__part").orderBy(*order)
    local = rows.withColumn("__local", F.row_number().over(within) - 1)
    joined = local.join(starts, [group, "__part"])
    return joined.withColumn("rank", F.col("__start") + F.col("__local")).drop("__part", "__local", "__start")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
