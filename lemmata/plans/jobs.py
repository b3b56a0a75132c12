"""Table-to-table jobs: each reads its inputs from paths and writes its result.

These are the entry points a scheduler calls. Each reads its input with a
declared schema and writes Parquet, so a job can be rerun on the same paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.operators.counts import consolidate_ngram_counts, consolidate_term_counts
from lemmata.operators.lemmatize import lemmatize_records, lemmatize_rows
from lemmata.sources.lexicon import Lexicon, install_lexicon, refresh_lexicon
from lemmata.sources.tables import (
    NGRAM_COUNTS_SCHEMA,
    TERM_COUNTS_SCHEMA,
    TEXT_RECORDS_SCHEMA,
    read_parquet,
    read_text_files,
    read_texts,
)

__all__ = [
    "install_lexicon",
    "refresh_lexicon",
    "lemmatize_text_records_job",
    "lemmatize_delivered_files",
    "consolidate_term_counts_job",
    "consolidate_ngram_counts_job",
    "write_table",
]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def lemmatize_text_records_job(
    spark: SparkSession, records_path: str, lexicon_root: str, output_path: str
) -> DataFrame:
    """Lemmatize the current version of each keyed line and write it keyed like the input.

    Rows with an error are kept, with their reason in ``error``.
    """
    records = read_parquet(spark, records_path, TEXT_RECORDS_SCHEMA)
    result = lemmatize_records(records, Lexicon.load(spark, lexicon_root))
    write_table(result, output_path)
    return spark.read.parquet(output_path)


def consolidate_term_counts_job(
    spark: SparkSession, counts_path: str, lexicon_root: str, output_path: str, on_collision: str = "first"
) -> DataFrame:
    """Re-key every term frequency table by lemma and write the result."""
    counts = read_parquet(spark, counts_path, TERM_COUNTS_SCHEMA)
    result = consolidate_term_counts(counts, Lexicon.load(spark, lexicon_root), on_collision=on_collision)
    write_table(result, output_path)
    return spark.read.parquet(output_path)


def consolidate_ngram_counts_job(
    spark: SparkSession,
    counts_path: str,
    lexicon_root: str,
    output_path: str,
    policy: str = "first_times_variants",
) -> DataFrame:
    """Re-key every n-gram frequency table by lemmatized form and write the result."""
    counts = read_parquet(spark, counts_path, NGRAM_COUNTS_SCHEMA)
    result = consolidate_ngram_counts(counts, Lexicon.load(spark, lexicon_root), policy=policy)
    write_table(result, output_path)
    return spark.read.parquet(output_path)


def lemmatize_delivered_files(
    spark: SparkSession, text_folder: str, json_folder: str, lexicon: Lexicon, output_path: str
) -> DataFrame:
    """Lemmatize texts that come as one file each or as JSON lines, and write the results as files.

    A text file is named ``<doc_id>.<hexadecimal UTF-8 bytes of its language>.txt``, in any sub-folder; JSON lines
    have doc_id, lang and text. Returns doc_id, format ('text' or 'json'), lang, text and lemmatized. A text whose
    language has no lexicon keeps its tokens.
    """
    name = F.regexp_extract("path", r"(\d+)\.([0-9A-Fa-f]*)\.txt$", 1)
    code = F.regexp_extract("path", r"(\d+)\.([0-9A-Fa-f]*)\.txt$", 2)
    files = read_text_files(spark, text_folder, {"recursiveFileLookup": "true"}).select(
        name.cast("long").alias("doc_id"), F.lit("text").alias("format"), F.unhex(code).cast("string").alias("lang"), "text"
    )
    lines = read_texts(spark, json_folder, "json", schema="doc_id long, lang string, text string")
    texts = files.unionByName(lines.withColumn("format", F.lit("json")))
    found = lemmatize_rows(texts, lexicon, keys=["doc_id"], carry=["format", "text"], unknown_error=False)
    write_table(found.select("doc_id", "format", "lang", "text", "lemmatized"), output_path)
    return spark.read.parquet(output_path).select("doc_id", "format", "lang", "text", "lemmatized")


def serve_requests_job(
    spark: SparkSession, requests_path: str, lexicon_root: str, output_path: str, route: str
) -> DataFrame:
    """Answer every logged request of one route and write one reply per request.

    Rejected requests are kept with their error and a null response; a
    redelivered request is answered once, from its earliest delivery.
    """
    from lemmata.operators.requests import serve_lines, serve_multiset
    from lemmata.sources.payloads import validate_payloads
    from lemmata.sources.tables import LEMMA_REQUESTS_SCHEMA

    requests = read_parquet(spark, requests_path, LEMMA_REQUESTS_SCHEMA)
    lexicon = Lexicon.load(spark, lexicon_root)
    validated = validate_payloads(requests, lexicon)
    serve = {"lines": serve_lines, "multiset": serve_multiset}[route]
    write_table(serve(validated, lexicon), output_path)
    return spark.read.parquet(output_path)


def split_requests_job(
    spark: SparkSession, requests_path: str, lexicon_root: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Judge every logged request once and write valid and rejected ones apart, the latter with their reason.

    Both lie under ``output_path``, in the folders ``rejected=false`` and ``rejected=true``.
    """
    from lemmata.sources.payloads import validate_payloads
    from lemmata.sources.tables import LEMMA_REQUESTS_SCHEMA

    requests = read_parquet(spark, requests_path, LEMMA_REQUESTS_SCHEMA)
    judged = validate_payloads(requests, Lexicon.load(spark, lexicon_root))
    judged = judged.select("request_id", "received_at", "route", "lang", "body", "error", F.col("error").isNotNull().alias("rejected"))
    write_table(judged, output_path, ["rejected"])
    stored = spark.read.schema(judged.schema).parquet(output_path)
    return stored.where("not rejected").drop("rejected", "error"), stored.where("rejected").drop("rejected")


def audit_lexicon_job(spark: SparkSession, imports_path: str, quarantine_path: str) -> DataFrame:
    """Write the delivered lexicon lines that installation drops or that look wrong, each with its reason."""
    from lemmata.operators.lexicon_checks import lexicon_audit
    from lemmata.sources.lexicon import read_imports

    write_table(lexicon_audit(read_imports(spark, imports_path)), quarantine_path)
    return spark.read.parquet(quarantine_path)


def quarantine_text_records_job(
    spark: SparkSession, records_path: str, lexicon_root: str, quarantine_path: str, clean_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write flagged submitted lines (with a reason) and the remaining lines, unchanged."""
    from lemmata.operators.quarantine import flag_text_records

    records = read_parquet(spark, records_path, TEXT_RECORDS_SCHEMA)
    flagged = flag_text_records(records, Lexicon.load(spark, lexicon_root))
    staged = work_path_for(spark, "flagged")
    write_table(flagged, staged)
    judged = spark.read.parquet(staged)
    write_table(judged.where("reason IS NOT NULL"), quarantine_path)
    write_table(judged.where("reason IS NULL").drop("reason"), clean_path)
    return spark.read.parquet(quarantine_path), spark.read.parquet(clean_path)


def work_path_for(spark: SparkSession, name: str) -> str:
    from lemmata.session import work_path

    return work_path(spark, name)
