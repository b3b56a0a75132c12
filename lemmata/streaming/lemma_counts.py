"""Lemma counts kept current while lines, and corrections of them, stream in.

Two tables are kept. One holds the current version of every keyed line, the other how often each form of a
lemma occurs. A micro-batch looks up which lines it replaces, and only the old and new versions of these are
tokenized: the old ones are taken off the counts, the new ones are added.

Every row also keeps what it was before the micro-batch that changed it last. A micro-batch that is repeated
after a failure starts from there, so nothing is counted twice, wherever the first attempt stopped. The tables
therefore belong to one stream checkpoint; a stream with a new checkpoint needs new tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.operators.analysis import LINE, form_counts, frequencies_of_forms
from lemmata.operators.lemmatize import lines_with_lemmas
from lemmata.operators.upsert import DEFAULT_BUCKETS, key_bucket, merge_partitions
from lemmata.session import checkpoint_root
from lemmata.sources.lexicon import Lexicon
from lemmata.sources.tables import TEXT_RECORDS_SCHEMA
from lemmata.streaming.streams import read_stream, run_stream

# The smallest version of a line is its current one: the latest, then the one with the smallest text, null last.
VERSION = T.StructType(
    [
        T.StructField("neg_time", T.LongType()),
        T.StructField("no_text", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_key", T.LongType()),
        T.StructField("now", VERSION),
        T.StructField("before", VERSION),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("now", T.LongType()),
        T.StructField("before", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _merge(spark: SparkSession, target: str, schema: T.StructType, changes: DataFrame, key: list[str], epoch: int, combine) -> DataFrame:
    """Apply ``changes`` (key, bucket and ``now``) of one micro-batch; ``combine`` gives the new value from the old one and the change."""

    def merge(both: DataFrame) -> DataFrame:
        stored = F.when(~F.col("fresh"), F.struct("epoch", "now", "before"))
        rows = both.groupBy(*key, "bucket").agg(
            F.max(stored).alias("old"), F.min(F.when(F.col("fresh"), F.col("now"))).alias("change")
        )
        start = F.when(F.col("old.epoch") == epoch, F.col("old.before")).otherwise(F.col("old.now"))
        rows = rows.withColumn("start", start).withColumn("new", combine(F.col("start"), F.col("change")))
        changed = F.col("change").isNotNull() & ~F.col("new").eqNullSafe(F.col("start"))
        return rows.select(
            *key,
            "bucket",
            F.when(changed, F.col("new")).otherwise(F.col("old.now")).alias("now"),
            F.when(changed, F.col("start")).otherwise(F.col("old.before")).alias("before"),
            F.when(changed, F.lit(epoch)).otherwise(F.col("old.epoch")).cast("bigint").alias("epoch"),
        )

    updates = changes.withColumns({"before": F.lit(None).cast(schema["before"].dataType), "epoch": F.lit(epoch).cast("bigint")})
    return merge_partitions(spark, target=target, schema=schema, updates=updates, key=key, partition_by=["bucket"], merge=merge)


def count_lemmas_stream(
    spark: SparkSession, records_path: str, lexicon: Lexicon, lines_path: str, counts_path: str, checkpoint: str,
    buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Count the lemmas of submitted lines as they arrive; a newer version of a line replaces what the older one counted."""
    checkpoint_root(spark)
    line = list(LINE)

    def apply(df: DataFrame, epoch: int) -> None:
        version = F.struct((-F.unix_micros("submitted_at")).alias("neg_time"), F.col("text").isNull().alias("no_text"), "text", "lang")
        latest = df.groupBy(*line).agg(F.min(version).alias("now")).withColumn("bucket", key_bucket(line, buckets))
        lines = _merge(spark, lines_path, LINES_SCHEMA, latest, line, epoch, lambda old, new: F.least(old, new))
        versions = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")))
        replaced = lines.where(F.col("epoch") == epoch).select(*line, F.inline(versions)).select(*line, "sign", "v.text", "v.lang")
        counts = form_counts(lines_with_lemmas(replaced, lexicon, keys=[*line, "sign"]), "sign").where("n <> 0")
        counts = counts.select("lang", "lemma", "token", F.col("n").alias("now"), key_bucket(["lang", "lemma"], buckets).alias("bucket"))
        _merge(
            spark, counts_path, COUNTS_SCHEMA, counts, ["lang", "lemma", "token"], epoch,
            lambda old, new: F.coalesce(old, F.lit(0)) + new,
        )

    stream = read_stream(spark, records_path, TEXT_RECORDS_SCHEMA, max_files_per_trigger)
    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def lemma_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Occurrences, lines and forms per (lang, lemma) as the kept table has them now."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).where("now > 0")
    return frequencies_of_forms(counts.withColumnRenamed("now", "n"))
