"""Recurring multi-word terms of lemmatized lines, scored by how far each stands on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import has_letter

LONGEST = 4


def term_counts(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Runs of 2 to 4 words that occur at least twice in their language: ``lang, lemmas, occurrences, lines``.

    ``lines`` has ``lang`` and ordered ``lemmas``. A word is a lemma with a letter and
    without a space; runs don't cross other lemmas. All runs that begin at a word are sent to their shuffle as one row,
    the longest of them, and without a line's key. Rows with the same first two words meet, so that the shorter runs
    are taken out and counted there, in ``parts`` parts if given, of which each should fit into a task's memory.
    """
    words = F.transform("lemmas", lambda x: F.when(has_letter(x) & ~F.contains(x, F.lit(" ")), x))
    names = ["a", "b", "c", "d"]

    def longest(i):
        return F.struct(*[F.get("words", i + n).alias(name) for n, name in enumerate(names)])

    starts = F.when(F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2))
    runs = F.filter(F.transform(starts, longest), lambda run: run["a"].isNotNull() & run["b"].isNotNull())

    def marked(ordered):
        # A line's runs are in order, so each is new to the line unless the run before begins with the same words.
        def mark(run, i):
            before = F.get(ordered, i - 1)
            same = [before[name].eqNullSafe(run[name]) for name in names]
            known = F.when((i == 0) | ~(same[0] & same[1]), 0).when(~same[2], 2).when(~same[3], 3).otherwise(4)
            return F.struct(*[run[name].alias(name) for name in names], known.cast("byte").alias("known"))

        return F.transform(ordered, mark)

    rows = lines.select("lang", words.alias("words")).select(
        "lang", F.inline(F.get(F.transform(F.array(F.array_sort(runs)), marked), F.lit(0)))
    )
    none = F.lit(None).cast("string")
    two, three = F.col("c").isNull(), F.col("c").isNull() | F.col("d").isNull()
    shorter = F.array(
        F.struct(F.lit(2).alias("n"), none.alias("third"), none.alias("fourth")),
        F.when(~two, F.struct(F.lit(3).alias("n"), F.col("c").alias("third"), none.alias("fourth"))),
        F.when(~three, F.struct(F.lit(4).alias("n"), F.col("c").alias("third"), F.col("d").alias("fourth"))),
    )
    found = rows.repartition(*([parts] if parts else []), "lang", "a", "b").select("lang", "a", "b", "known", F.inline(F.array_compact(shorter)))
    counted = found.groupBy("lang", "a", "b", "third", "fourth").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count(F.when(F.col("known") < F.col("n"), 1)).alias("lines")
    )
    lemmas = F.array_compact(F.array("a", "b", "third", "fourth")).alias("lemmas")
    return counted.where("occurrences >= 2").select("lang", lemmas, "occurrences", "lines")


def scored_terms(terms: DataFrame) -> DataFrame:
    """``term_counts`` rows with the longer terms that contain each, and a score.

    A term that mostly occurs inside longer ones scores low: the score is the term's occurrences less the mean of its
    containers', times the binary logarithm of its length. Each term is sent to the few shorter ones in it, so no two
    terms are compared. ``terms`` is read twice and is best a stored table.
    """
    spans = [(start, n) for n in range(2, LONGEST) for start in range(1, LONGEST - n + 2)]
    inner = F.array(*[F.when((F.size("lemmas") > n) & (F.size("lemmas") >= start + n - 1), F.slice("lemmas", start, n)) for start, n in spans])
    held = terms.select("lang", F.explode(F.array_distinct(F.array_compact(inner))).alias("lemmas"), "occurrences")
    held = held.groupBy("lang", "lemmas").agg(F.count(F.lit(1)).alias("containers"), F.avg("occurrences").alias("mean"))
    own = F.col("occurrences") - F.coalesce("mean", F.lit(0.0))
    return terms.join(held, ["lang", "lemmas"], "left").select(
        "lang",
        F.array_join("lemmas", " ").alias("phrase"),
        F.size("lemmas").alias("words"),
        "occurrences",
        "lines",
        F.coalesce("containers", F.lit(0)).alias("containers"),
        (F.log2(F.size("lemmas")) * own).alias("score"),
    )
