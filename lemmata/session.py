"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a table may have to be broadcast to every executor.
# Lexicons of real languages hold tens to hundreds of thousands of forms;
# anything above this goes through a shuffle join instead.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest amount of column data (string bytes plus 8 bytes per other value) a
# broadcast table may hold; the in-memory hash table is a small multiple of it.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so an
    unset value is an error there. In local mode, where one machine is the
    whole cluster, a fresh folder is created and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="lemmata-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex}"


def _value_bytes(field: T.StructField):
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(col)), F.lit(0))
    return F.lit(8)


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True if ``df`` has at most ``max_rows`` rows holding at most ``max_bytes`` of data.

    One small job reads at most max_rows + 1 rows, so a large table is
    rejected without being read in full.
    """
    sizes = [_value_bytes(f) for f in df.schema.fields]
    size = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count and data size.

    Above the bound the table is returned unmarked, so the join falls back to
    a shuffle join, where adaptive execution splits skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def tune_session(spark: SparkSession) -> SparkSession:
    """Enable adaptive execution and skew handling if the session has not decided."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
