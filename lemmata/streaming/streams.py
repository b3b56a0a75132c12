"""Structured Streaming jobs over the service's append-only tables.

Every job reads its source with a declared schema, keeps its progress in a
checkpoint, and writes through ``foreachBatch`` with merges that are
idempotent. A micro-batch replayed after a restart therefore leaves the
tables as they were, and nothing is dropped as late: no watermark is used,
because a late row must still win or lose against the stored rows by its
own time.

* :func:`lemmatize_records_stream` keeps a keyed lemmatized-records table
  current (latest submission per key wins).
* :func:`consolidate_term_counts_stream` keeps running term sums in Spark's
  state store and rewrites the consolidated rows of the tables it touched.
* :func:`serve_requests_stream` keeps the earliest delivery of every
  request in the state store and upserts one reply per request.

A micro-batch of a stateful query is checkpointed before use, so its state
update runs exactly once however many steps read it. State is kept in the
RocksDB state store (on executor disk) unless the session names a provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.operators.counts import consolidate_term_counts
from lemmata.operators.requests import serve_lines, serve_multiset
from lemmata.operators.upsert import DEFAULT_BUCKETS, key_bucket, merge_partitions, read_lemmatized, upsert_lemmatized
from lemmata.session import checkpoint_root
from lemmata.sources.lexicon import Lexicon
from lemmata.sources.payloads import allow_repeated_keys, validate_first_deliveries
from lemmata.sources.tables import LEMMA_REQUESTS_SCHEMA, TERM_COUNTS_SCHEMA, TEXT_RECORDS_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet at ``path`` (a folder of files, or one file) as an append-only stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


# Keys are kept for as long as a stream runs (there is no watermark), so state
# grows with the data: RocksDB keeps it on executor disk instead of the heap,
# and its changelogs go to the stream's checkpoint. A provider the session
# already names is left as it is; a restarted query keeps the provider
# recorded in its checkpoint.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


_HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def large_state(spark: SparkSession) -> SparkSession:
    """Use the disk-backed RocksDB state store unless the session has chosen one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.sparkContext.getConf().contains(key) or spark.conf.get(key) != _HEAP_STATE_STORE
    if not chosen:
        for name, value in STATE_STORE_DEFAULTS.items():
            spark.conf.set(name, value)
    return spark


def run_stream(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- keyed lemmatized records -------------------------------------------------


def lemmatize_records_stream(
    spark: SparkSession, records_path: str, lexicon: Lexicon, target: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Lemmatize submitted lines as they arrive and merge them into the keyed table ``target``."""
    checkpoint_root(large_state(spark))
    stream = read_stream(spark, records_path, TEXT_RECORDS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: upsert_lemmatized(spark, target, df, lexicon))
    return run_stream(writer, checkpoint, available_now)


# --- term counts ------------------------------------------------------------------

TERM_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def consolidate_term_counts_stream(
    spark: SparkSession, counts_path: str, lexicon: Lexicon, sums_path: str, result_path: str, checkpoint: str,
    buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Consolidate term frequency rows by lemma as they arrive.

    Term sums per (batch_id, lang, term) live in the state store; each
    micro-batch emits the sums it changed, which replace the stored sums,
    and the consolidated rows of every touched hash bucket of (batch_id,
    lang) are recomputed from the stored sums and overwritten.
    """
    checkpoint_root(large_state(spark))
    stream = read_stream(spark, counts_path, TERM_COUNTS_SCHEMA, max_files_per_trigger)
    sums = (
        stream.where(F.col("term").isNotNull() & F.col("freq").isNotNull())
        .groupBy("batch_id", "lang", "term")
        .agg(F.sum("freq").alias("freq"))
    )

    def apply(df: DataFrame, epoch: int) -> None:
        # One execution of the stateful plan per micro-batch: every later step
        # reads the checkpointed rows.
        updates = df.checkpoint(eager=True).select(
            "batch_id", "lang", "term", "freq", F.lit(epoch).cast("bigint").alias("epoch"),
            key_bucket(["batch_id", "lang"], buckets).alias("bucket"),
        )
        merge_partitions(
            spark, target=sums_path, schema=TERM_SUMS_SCHEMA, updates=updates,
            key=["batch_id", "lang", "term"], partition_by=["bucket"],
            merge=lambda both: both.groupBy("batch_id", "lang", "term")
            .agg(F.max(F.struct("epoch", "freq", "bucket")).alias("w"))
            .select("batch_id", "lang", "term", "w.freq", "w.epoch", "w.bucket"),
        )
        touched = [r[0] for r in updates.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = spark.read.schema(TERM_SUMS_SCHEMA).parquet(sums_path).where(F.col("bucket").isin(touched))
        result = consolidate_term_counts(stored.select("batch_id", "lang", "term", "freq"), lexicon)
        (
            result.withColumn("bucket", key_bucket(["batch_id", "lang"], buckets))
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(result_path)
        )

    writer = sums.writeStream.outputMode("update").foreachBatch(apply)
    return run_stream(writer, checkpoint, available_now)


# --- requests -----------------------------------------------------------------------

REQUESTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


QUARANTINE_SCHEMA = T.StructType([f for f in REQUESTS_TABLE_SCHEMA.fields if f.name != "response"])


def _quarantine(spark: SparkSession, target: str, judged: DataFrame) -> None:
    """Put rejected requests into the quarantine table; one judged valid later stays there without an error."""
    columns = [f.name for f in QUARANTINE_SCHEMA.fields]
    merge_partitions(
        spark, target=target, schema=QUARANTINE_SCHEMA, updates=judged, key=["request_id"], partition_by=["bucket"],
        merge=lambda both: both.groupBy("request_id")
        .agg(F.max(F.struct("fresh", *columns)).alias("w"), F.bool_and("fresh").alias("is_new"))
        .where("w.error is not null or not is_new").select("w.*"),
    )


def serve_requests_stream(
    spark: SparkSession, requests_path: str, lexicon: Lexicon, target: str, checkpoint: str, quarantine: str | None = None,
    buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Answer logged requests as they arrive, one reply per request_id.

    The earliest delivery of each request is kept in the state store, so a
    redelivery or retry in a later micro-batch changes nothing, while an
    earlier copy that arrives late replaces the reply built from a later one.
    Rejected requests are also written to the table at ``quarantine``, if given.
    """
    checkpoint_root(large_state(spark))
    allow_repeated_keys(spark)
    stream = read_stream(spark, requests_path, LEMMA_REQUESTS_SCHEMA, max_files_per_trigger)
    first = stream.groupBy("request_id").agg(
        F.min(F.struct("received_at", "route", "lang", "body")).alias("_f"), F.count(F.lit(1)).alias("deliveries")
    )

    def apply(df: DataFrame, epoch: int) -> None:
        rows = df.checkpoint(eager=True).select(
            "request_id", "_f.received_at", "_f.route", "_f.lang", "_f.body", "deliveries"
        )
        validated = validate_first_deliveries(rows, lexicon)
        replies = serve_lines(validated, lexicon).unionByName(serve_multiset(validated, lexicon))
        table = validated.select("request_id", "received_at", "route", "lang", "body", "error").join(
            replies.select("request_id", "response"), "request_id", "left"
        )
        stored = merge_partitions(
            spark, target=target, schema=REQUESTS_TABLE_SCHEMA,
            updates=table.withColumn("bucket", key_bucket(["request_id"], buckets)),
            key=["request_id"], partition_by=["bucket"],
            merge=lambda both: both.groupBy("request_id")
            .agg(F.min(F.struct(*[f.name for f in REQUESTS_TABLE_SCHEMA.fields if f.name != "request_id"])).alias("w"))
            .select("request_id", "w.*"),
        )
        if quarantine is not None:
            _quarantine(spark, quarantine, stored.join(rows.select("request_id"), "request_id", "left_semi"))

    writer = first.writeStream.outputMode("update").foreachBatch(apply)
    return run_stream(writer, checkpoint, available_now)


def requests_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(REQUESTS_TABLE_SCHEMA).parquet(target)


def replies(spark: SparkSession, target: str, route: str) -> DataFrame:
    """Replies of one route from the streamed requests table."""
    t = requests_table(spark, target)
    return t.where(F.col("route") == route).select("request_id", "lang", "error", "response")


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected requests with their reason, raw language, body and first receipt time, from the quarantine table."""
    t = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    return t.where(F.col("error").isNotNull()).select("request_id", "route", "lang", "error", "body", "received_at")


def hourly_volume(spark: SparkSession, target: str) -> DataFrame:
    """Distinct requests per UTC hour of first receipt and route."""
    hour = 3_600_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("received_at") / F.lit(hour)) * F.lit(hour))
    return requests_table(spark, target).groupBy(start.alias("window_start"), "route").agg(
        F.count(F.lit(1)).alias("requests")
    )


__all__ = [
    "read_stream",
    "lemmatize_records_stream",
    "consolidate_term_counts_stream",
    "serve_requests_stream",
    "read_lemmatized",
    "replies",
    "quarantined",
    "hourly_volume",
]
