"""Changes in the use of lemmas from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import has_letter, utc_day


def weekly_trends(tokens: DataFrame) -> DataFrame:
    """Compare each lemma's share of a language's words with its share in the calendar week before.

    ``tokens`` are token rows with ``submitted_at``; words are lemmas with a letter. Weeks start on Monday, UTC. Lemmas
    missing from one of the two weeks count 0 there; weeks without words, or without words in the week before, give
    no rows. ``z`` tells how many standard errors the two shares are apart if the word's true share is the same.
    """
    monday = F.date_sub(F.next_day(utc_day("submitted_at"), "Monday"), 7)
    words = tokens.where(has_letter("lemma")).groupBy(F.col("model_lang").alias("lang"), monday.alias("week"), "lemma").agg(
        F.count(F.lit(1)).alias("n")
    )

    def side_by_side(counts: DataFrame, key: list[str], now: str, before: str) -> DataFrame:
        """Each week's counts beside those of the week before, which are the same rows dated a week later."""
        rest = [c for c in key if c != "week"]
        this = counts.select(*rest, "week", F.col("n").alias(now), F.lit(0).cast("long").alias(before))
        last = counts.select(*rest, F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias(now), F.col("n").alias(before))
        return this.unionByName(last).groupBy(*key).agg(F.sum(now).alias(now), F.sum(before).alias(before))

    totals = words.groupBy("lang", "week").agg(F.sum("n").alias("n"))
    totals = side_by_side(totals, ["lang", "week"], "a", "b").where("a > 0 AND b > 0")
    rows = side_by_side(words, ["lang", "week", "lemma"], "occurrences", "previous").join(totals, ["lang", "week"])
    p = (F.col("occurrences") + F.col("previous")) / (F.col("a") + F.col("b"))
    share, previous = F.col("occurrences") / F.col("a"), F.col("previous") / F.col("b")
    error = F.sqrt(p * (1 - p) * (1 / F.col("a") + 1 / F.col("b")))
    return rows.select(
        "lang", "week", "lemma", "occurrences", "previous", share.alias("share"), previous.alias("previous_share"),
        F.when(p < 1, (share - previous) / error).alias("z"),
    )
