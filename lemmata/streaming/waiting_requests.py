"""Requests that wait too long for a reply, followed while the request log and the serving log come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.operators.upsert import DEFAULT_BUCKETS, key_bucket, merge_partitions
from lemmata.session import checkpoint_root
from lemmata.sources.tables import LEMMA_REQUESTS_SCHEMA, SERVED_REQUESTS_SCHEMA
from lemmata.streaming.streams import large_state, read_stream, run_stream

WAITING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("last_received_at", T.TimestampType()),
        T.StructField("served_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def follow_requests_stream(
    spark: SparkSession, requests_path: str, served_path: str, target: str, checkpoint: str,
    buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Keep the first receipt and the first reply of every request in the table at ``target``.

    Both logs are one stream, so either may run ahead. Only smallest and greatest times are kept, which neither
    repeated nor late rows, nor a repeated micro-batch, can change wrongly.
    """
    checkpoint_root(large_state(spark))
    requests = read_stream(spark, requests_path, LEMMA_REQUESTS_SCHEMA, max_files_per_trigger)
    served = read_stream(spark, served_path, SERVED_REQUESTS_SCHEMA, max_files_per_trigger)
    both = requests.select("request_id", "route", "received_at").unionByName(served.select("request_id", "served_at"), allowMissingColumns=True)
    received = F.when(F.col("received_at").isNotNull(), F.struct("received_at", "route"))
    times = both.groupBy("request_id").agg(
        F.min(received).alias("first"), F.max("received_at").alias("last_received_at"), F.min("served_at").alias("served_at")
    )

    def apply(df: DataFrame, epoch: int) -> None:
        rows = df.select("request_id", "first.*", "last_received_at", "served_at", key_bucket(["request_id"], buckets).alias("bucket"))
        merge_partitions(
            spark, target=target, schema=WAITING_SCHEMA, updates=rows, key=["request_id"], partition_by=["bucket"],
            merge=lambda stored: stored.groupBy("request_id", "bucket")
            .agg(F.min(received).alias("first"), F.max("last_received_at").alias("last_received_at"), F.min("served_at").alias("served_at"))
            .select("request_id", "first.*", "last_received_at", "served_at", "bucket"),
        )

    return run_stream(times.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


def overdue_requests(spark: SparkSession, target: str, hours: int = 6) -> DataFrame:
    """Logged requests whose reply took, or is taking, more than ``hours``; the latest receipt in the log is the present."""
    waiting = spark.read.schema(WAITING_SCHEMA).parquet(target).where("received_at is not null")
    present = waiting.agg(F.max(F.unix_micros("last_received_at"))).first()[0]
    waited = F.coalesce(F.unix_micros("served_at"), F.lit(present).cast("bigint")) - F.unix_micros("received_at")
    return waiting.where(waited > hours * 3_600_000_000).select("request_id", "route", "received_at", "served_at")
