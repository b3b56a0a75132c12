"""Explicit schemas and readers for the service's tables.

Reading with a declared schema avoids schema inference on large inputs and
keeps column types stable from one delivery to the next.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.session import work_path

TEXT_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_key", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

LEXICON_IMPORTS_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("imported_at", T.TimestampType()),
    ]
)

LEMMA_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SERVED_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("serving_batch", T.LongType()),
        T.StructField("served_at", T.TimestampType()),
    ]
)

TERM_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("freq", T.LongType()),
    ]
)

NGRAM_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("ngram", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("n", T.IntegerType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# The installed lexicon: one row per (model, lang, form), stored partitioned
# by model and lang so that a lookup reads only the languages it needs.
LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

SCHEMAS = {
    "text_records": TEXT_RECORDS_SCHEMA,
    "lexicon_imports": LEXICON_IMPORTS_SCHEMA,
    "lemma_requests": LEMMA_REQUESTS_SCHEMA,
    "served_requests": SERVED_REQUESTS_SCHEMA,
    "term_counts": TERM_COUNTS_SCHEMA,
    "ngram_counts": NGRAM_COUNTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table stored as ``<name>.parquet`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables from a folder of ``<name>.parquet`` tables."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


# A task reads about this many files or bytes of a folder of small files.
FILES_PER_TASK = 500
BYTES_PER_TASK = 64 * 1024 * 1024
# Files of a tree of folders that are listed at once. A single folder is always listed whole.
LISTED_FILES = 20_000


def _folder_groups(spark: SparkSession, path: str) -> list[list[str]]:
    """The files and folders under ``path`` in groups of about LISTED_FILES files, without those that Spark's readers skip."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    groups, room = [], 0

    def add(found: str, files: int) -> None:
        nonlocal room
        if not groups or files > room:
            groups.append([])
            room = LISTED_FILES
        groups[-1].append(re.sub(r"([\\{}\[\]*?])", r"\\\1", found))  # a name is no pattern
        room -= files

    def visit(folder) -> None:
        size = fs.getContentSummary(folder)
        if size.getFileCount() <= LISTED_FILES or size.getDirectoryCount() == 1:
            add(folder.toString(), size.getFileCount())
            return
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if status.isDirectory():
                visit(status.getPath())
            else:
                add(status.getPath().toString(), 1)

    for status in fs.globStatus(root) or []:
        visit(status.getPath())
    return groups


def read_text_files(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Every file under ``path`` as one row: ``path`` (URL-encoded) and ``text``, byte for byte as UTF-8.

    Spark keeps the listing of all files that a table is read from in the driver. With the option
    ``recursiveFileLookup``, a tree of very many files is therefore read some folders at a time, and the texts are
    stored as one table in the checkpoint folder.
    """
    options = options or {}
    groups = _folder_groups(spark, path) if str(options.get("recursiveFileLookup")).lower() == "true" else []
    if len(groups) < 2:
        return _listed_texts(spark, [path], options)
    stored = work_path(spark, "texts")
    for group in groups:
        _listed_texts(spark, group, options).write.mode("append").parquet(stored)
    return spark.read.schema("path string, text string").parquet(stored)


def _listed_texts(spark: SparkSession, paths: list[str], options: dict[str, str]) -> DataFrame:
    """The files under ``paths``, whose listing the driver holds.

    Spark's scans skip files without a byte. The listing that the scan is planned from has them too, so the
    texts are joined to it and an empty file gives ''. The listing stays in the JVM. Spark plans a task for every
    few small files; these are put together, so that a folder of millions doesn't drown in tasks.
    """
    files = spark.read.format("binaryFile").options(**options).load(paths)
    names = files._jdf.inputFiles()
    size = files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    tasks = max(spark.sparkContext.defaultParallelism, len(names) // FILES_PER_TASK + size // BYTES_PER_TASK)
    functions = spark.sparkContext._jvm.org.apache.spark.sql.functions
    listed = DataFrame(
        spark.range(1)._jdf.select(spark.sparkContext._jvm.PythonUtils.toSeq([functions.explode(functions.lit(names)).alias("path")])), spark
    )
    # Local paths are spelled with one slash or with three.
    one_slash = F.regexp_replace("path", "^file:/+", "file:/").alias("path")
    texts = files.select(F.col("_metadata.file_path").alias("path"), F.col("content").cast("string").alias("text"))
    found = listed.select(one_slash).join(texts.coalesce(tasks).select(one_slash, "text"), "path", "left")
    return found.select("path", F.coalesce("text", F.lit("")).alias("text"))


def read_texts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    *,
    keys: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    lang: str | None = "lang",
    language: str | None = None,
    schema: T.StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Texts to lemmatize from files of any format Spark reads, as ``keys..., lang, text``.

    Structured formats (Parquet, ORC, JSON, CSV, ...) give the named key,
    language and text columns; only those are selected, so a columnar scan
    reads nothing else. When the files carry no language column, pass
    ``lang=None`` and a fixed ``language`` for every row.

    Plain text files (``fmt="text"``) are read whole by :func:`read_text_files`, one
    row per file, keyed by ``path``, with the fixed ``language``. Lines of a text
    file have no stable key of their own, so texts that must be addressed line by
    line belong in a structured format with a key column.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "text":
        return read_text_files(spark, path, options).select("path", F.lit(language).cast("string").alias("lang"), "text")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.format(fmt).load(path)
    lang_col = F.col(lang).cast("string") if lang is not None else F.lit(language).cast("string")
    return df.select(*keys, lang_col.alias("lang"), F.col(text).cast("string").alias("text"))
