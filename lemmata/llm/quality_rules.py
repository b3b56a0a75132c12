"""Quality rules on texts, applied as a cascade whose order follows from measured cost and rejection.

Everything here is Spark column functions. A rule says which texts it rejects; a text that one rule
rejects isn't looked at by the rules after it, so the order changes the work but never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize, read_documents

NOT_SPACE = r"[^ \t-\r]"
SYMBOLS = "[#*$%&|<>]"

# Texts on which each rule's time and rejections are measured.
SAMPLE_ROWS = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_chars(words: Column) -> Column:
    """Characters in all words."""
    return F.length(F.array_join(words, "")).cast("long")


def matches(text: Column, pattern: str) -> Column:
    """How often a pattern occurs; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_neighbours(words: Column) -> Column:
    """Words equal to the word before."""
    return F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words within windows of ``size`` words that occur twice or more in the text, the first included.

    Each window's hash and place share one 64-bit number, because such numbers sort fastest. Windows
    whose shortened hashes meet are then compared by their words. ``words`` must be a column that is
    already computed, as ``with_words`` makes it, or else every window computes it again.
    """
    place_bits = 31

    def window(at: Column) -> list[Column]:
        return [F.get(words, at + k) for k in range(size)]

    def beside_equal(ordered: Column, equal: Callable[[Column, Column], Column]) -> Column:
        return F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i + 1)) | equal(x, F.get(ordered, i - 1)))

    def place(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit((1 << place_bits) - 1)).cast("int")

    # Windows cut short by the end of the text hold nulls and are equal to no other.
    packed = F.transform(
        words,
        lambda w, i: F.shiftleft(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]), place_bits).bitwiseOR(i.cast("long")),
    )
    alike = let(F.sort_array(packed), lambda x: beside_equal(x, lambda a, b: F.shiftright(a.bitwiseXOR(b), place_bits) == 0))
    exact = F.array_sort(F.transform(alike, lambda v: F.struct(F.array(*window(place(v))).alias("w"), place(v).alias("at"))))
    starts = F.array_sort(F.transform(let(exact, lambda x: beside_equal(x, lambda a, b: a["w"] == b["w"])), lambda v: v["at"]))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(done: Column, at: Column) -> Column:
        return F.struct((at + size).alias("end"), (done["n"] + at + size - F.greatest(done["end"], at)).alias("n"))

    return F.aggregate(starts, nothing, add, lambda done: done["n"]).cast("long")


class Rule(NamedTuple):
    """``rejects`` takes the text and its words as columns and is true where the text fails."""

    name: str
    rejects: Callable[[Column, Column], Column]


def pattern_share(pattern: str, limit: float) -> Callable[[Column, Column], Column]:
    """Texts with more than ``limit`` matches of ``pattern`` for each word."""
    return lambda text, words: matches(text, pattern) > limit * F.size(words)


#: At least 50 words, at most half of them in repeated runs of three.
LENGTH_AND_REPETITION = (
    Rule("few_words", lambda text, words: F.size(words) < 50),
    Rule("repeated_runs", lambda text, words: 100 * repeated_words(words) > 50 * F.size(words)),
)
#: Symbols, capitals, stacked marks, repeated words and lines, and word lengths that prose doesn't have.
FORM = (
    Rule("symbols", pattern_share(SYMBOLS, 0.2)),
    Rule("capitals", pattern_share(r"(?<!\p{L})\p{Lu}{2,}(?!\p{L})", 0.4)),
    Rule("stacked_marks", pattern_share(r"[!?]{2,}", 0.1)),
    Rule("repeated_neighbours", lambda text, words: repeated_neighbours(words) > 0.3 * F.size(words)),
    Rule("repeated_lines", lambda text, words: duplicate_lines(text) > 0.5 * F.size(F.split(text, "\n"))),
    Rule("word_length", lambda text, words: ~word_chars(words).between(2 * F.size(words), 20 * F.size(words))),
)
#: The name of the column that holds a text's words while rules are applied.
WORDS = "__words_of_text"


def with_words(docs: DataFrame) -> DataFrame:
    """Add each text's words as a column that is computed once.

    Spark copies a plain column's expression into the conditions that use it, and so into each step of
    their loops; it can't do so with what ``explode`` returns.
    """
    return docs.select("*", F.explode(F.array(words(F.col("text")))).alias(WORDS))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections for each second of work, most first, as measured on some texts.

    A rule that rejects nothing there comes last, cheap ones first. Only the order depends on the sample.
    """
    sample = with_words(materialize(docs.select("text").sample(0.05, seed=5).limit(sample_rows), "rule-sample")).coalesce(1)
    cost = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(F.col("text"), F.col(WORDS)))).first()[0]
        seconds = time.perf_counter() - began
        cost[rule.name] = (-rejected / seconds, seconds)
    return sorted(rules, key=lambda rule: cost[rule.name])


def passes(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """Whether no rule rejects the text; the rules are tried in order up to the first that does."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(text, words), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = LENGTH_AND_REPETITION + FORM) -> DataFrame:
    """The rows of ``docs`` whose ``text`` no rule rejects, with all their columns.

    Null, empty and blank texts have no words and are rejected by the length rule. Equal texts fare alike.
    """
    ordered = order_rules(docs, rules)
    return with_words(docs).where(passes(ordered, F.col("text"), F.col(WORDS))).drop(WORDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its repetition and symbol counts, and whether the quality rules keep it."""
    docs = read_documents(spark, data_dir)
    text, own = F.col("text"), F.col(WORDS)
    counted = with_words(docs.select("doc_id", "text")).select(
        "doc_id",
        "text",
        WORDS,
        F.size(own).cast("long").alias("n_words"),
        word_chars(own).alias("word_chars"),
        matches(text, SYMBOLS).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(own).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(order_rules(docs, FORM), text, own))
    return counted.withColumn("base_failed", failed).withColumn("kept", kept).drop("text", WORDS)
