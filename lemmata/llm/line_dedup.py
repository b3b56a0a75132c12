"""Remove runs of lines that an earlier document, or an earlier place, has already.

Texts are sequences of line ids. Prefix doubling names every block of 1, 2, 4, ... lines; two names
then tell whether any two runs are equal. Suffixes that share their first lines form an interval of
the suffix array, and all of an interval but its first suffix are copies. Everything here is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize, read_documents


def _line_blocks(docs: DataFrame, levels: int, min_words: int) -> DataFrame:
    """One row for each line that isn't blank, and one for the end of each text.

    ``names`` has the names of the blocks of 1, 2, 4, ... lines that start there. ``upto`` is the end of
    the shortest run of ``min_words`` words from there on, ``since`` the start of the shortest one before.
    """
    split = F.split("text", "\n")
    line = F.transform(
        split,
        lambda x, i: F.struct(
            i.alias("at"),
            F.xxhash64(x).alias("name"),
            F.regexp_count(x, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"),
        ),
    )
    end = F.struct(F.size(split).alias("at"), F.lit(None).cast("long").alias("name"), F.lit(0).cast("long").alias("words"))
    rows = (
        docs.where("text is not null")
        .select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.concat(line, F.array(end)).alias("lines"))
        .dropDuplicates(["doc"])
        .select("doc_id", "doc", F.posexplode(F.filter("lines", lambda x: (x["words"] > 0) | x["name"].isNull())).alias("p", "line"))
        .select("doc_id", "doc", "p", "line.at", "line.words", F.col("line.name").alias("name0"))
    )
    inside = Window.partitionBy("doc").orderBy("p")
    for k in range(1, levels):
        half = F.lead(f"name{k - 1}", 2 ** (k - 1)).over(inside)
        rows = rows.withColumn(f"name{k}", F.when(half.isNotNull(), F.xxhash64(f"name{k - 1}", half)))
    before = F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("before", F.coalesce(before, F.lit(0)))
    ahead = Window.partitionBy("doc").orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    behind = Window.partitionBy("doc").orderBy("before").rangeBetween(Window.unboundedPreceding, -min_words)
    return rows.select(
        "doc_id",
        "doc",
        "p",
        "at",
        F.array(*[f"name{k}" for k in range(levels)]).alias("names"),
        F.last("p").over(ahead).alias("upto"),
        F.last("p").over(behind).alias("since"),
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc`` (a hash of id and text) and the sorted numbers of its lines that repeat earlier ones.

    A line is listed if it lies in a run of consecutive lines with ``min_words`` words or more that occurs
    earlier: in a document with a smaller id, or further up in the same one. Every such run, however
    long, is the union of the shortest ones that start or end at its lines, so only those are compared.
    """
    levels = min_words.bit_length()
    blocks = materialize(_line_blocks(docs, levels, min_words), "line-blocks")
    runs = (
        blocks.where("upto is not null")
        .select("doc", F.col("p").alias("first"), F.col("upto").alias("end"))
        .union(blocks.where("since is not null").select("doc", "since", "p"))
        .distinct()
        .withColumn("level", F.length(F.bin(F.col("end") - F.col("first"))) - 1)
    )
    # A run of n lines is named by the two blocks of 2**k lines, 2**k <= n, at its start and at its end.
    heads = blocks.select("doc", F.col("p").alias("first"), "doc_id", "at", F.col("names").alias("head"))
    tails = blocks.select("doc", F.col("p").alias("tail"), F.col("names").alias("tail_names"))
    named = (
        runs.join(heads, ["doc", "first"])
        .withColumn("tail", F.expr("end - shiftleft(1, level)"))
        .join(tails, ["doc", "tail"])
        .select(
            "doc",
            "first",
            "end",
            F.struct("doc_id", "doc", "first").alias("place"),
            (F.col("end") - F.col("first")).alias("n"),
            F.get("head", F.col("level")).alias("head"),
            F.get("tail_names", F.col("level")).alias("tail"),
        )
    )
    named = materialize(named, "line-runs")
    intervals = named.groupBy("n", "head", "tail").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("original"))
    copies = named.join(intervals.where("copies > 1"), ["n", "head", "tail"]).where(~F.col("place").eqNullSafe(F.col("original")))
    covered = copies.select("doc", F.explode(F.sequence("first", F.col("end") - 1)).alias("p")).distinct()
    return covered.join(blocks.select("doc", "p", "at"), ["doc", "p"]).groupBy("doc").agg(
        F.sort_array(F.collect_list("at")).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` lists; all other lines stay as they are.

    Documents of which no word is left are dropped. Null, empty and blank texts are returned unchanged.
    Rows with equal id and text are one document and all get its text. Shorter repeated lines stay.
    """
    repeated = repeated_lines(docs, min_words).toDF("__doc", "__repeated")
    joined = docs.withColumn("__doc", F.xxhash64("doc_id", "text")).join(repeated, "__doc", "left")
    # Explode computes the lines once for each row, whatever uses them below.
    split = joined.select("*", F.explode(F.array(F.split(F.coalesce("text", F.lit("")), "\n"))).alias("__lines"))
    starts = F.concat(F.array(F.lit(-1)), F.col("__repeated"))
    ends = F.concat(F.col("__repeated"), F.array(F.size("__lines")))
    between = F.zip_with(starts, ends, lambda a, b: F.slice(F.col("__lines"), a + 2, b - a - 1))
    left = F.array_join(F.flatten(between), "\n")
    text = F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(left)
    return (
        split.withColumn("text", text)
        .where(F.col("__repeated").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
        .select(docs.columns)
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with what is left of their text, and how many lines were removed as copies."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    before = docs.select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    return drop_repeated_lines(before).select(
        "doc_id", "text", (F.col("n_lines") - F.size(F.split("text", "\n"))).alias("n_removed")
    )
