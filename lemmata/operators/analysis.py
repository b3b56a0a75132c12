"""Corpus statistics over lemmatized lines: frequencies, coverage, tf-idf, pairs.

Inputs are token rows of the current version of each keyed line (see
:func:`lemmata.operators.lemmatize.token_rows`). Token rows derived from
:func:`current_records` stay hash-partitioned by (batch_id, line_key), so
per-line steps run without an exchange. Aggregates by language and lemma
combine map-side before their shuffle. Top-k lists rank within hash
buckets first, so no language is ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lemmata.functions.text import counted_items, has_letter, run_lengths, tokenize, utc_day
from lemmata.session import checkpoint_root, sized_broadcast

LINE = ["batch_id", "line_key"]
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (a total order), gap-free.

    Rows are first ranked within (group, hash bucket), keeping k per bucket.
    The final ranking then sees at most k x buckets rows per group, however
    large the group is.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(TOP_K_BUCKETS))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k).drop("_bucket", "_r")


def form_counts(lines: DataFrame, weight: str = "1") -> DataFrame:
    """Per (model language, lemma): ``n`` occurrences of each token and, under a null token, the lines with the lemma.

    ``lines`` have ``model_lang``, ``text`` and the ``lemmas`` of its tokens. ``weight``, a value of the line, multiplies
    what it counts. Counts are combined before the shuffle, which therefore grows with the forms, not with the tokens.
    """
    forms = F.zip_with("lemmas", tokenize("text"), lambda lemma, token: F.struct(lemma.alias("lemma"), token.alias("token")))
    found = lines.select(F.col("model_lang").alias("lang"), F.expr(weight).alias("w"), F.inline(counted_items(forms, lambda x: x["lemma"])))
    # A line is counted at one of the lemma's forms in it.
    counts = found.select("lang", "w", "item.lemma", "item.token", (F.col("first") * F.col("w")).alias("line"))
    counts = counts.groupBy("lang", "lemma", "token").agg(F.sum("w").alias("n"), F.sum("line").alias("lines"))
    both = F.array(F.struct("token", "n"), F.struct(F.lit(None).cast("string").alias("token"), F.col("lines").alias("n")))
    return counts.select("lang", "lemma", F.inline(both)).groupBy("lang", "lemma", "token").agg(F.sum("n").alias("n"))


def frequencies_of_forms(counts: DataFrame) -> DataFrame:
    """Occurrences, lines and distinct forms per (lang, lemma) from :func:`form_counts`."""
    is_form = F.col("token").isNotNull()
    return counts.groupBy("lang", "lemma").agg(
        F.sum(F.when(is_form, F.col("n"))).alias("occurrences"),
        F.sum(F.when(~is_form, F.col("n"))).alias("lines"),
        F.count("token").alias("forms"),
    )


def lemma_frequencies(lines: DataFrame) -> DataFrame:
    """Occurrences, lines and distinct forms per (model language, lemma) of lines as :func:`form_counts` takes them."""
    return frequencies_of_forms(form_counts(lines))


def top_lemmas(frequencies: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent lemmas holding a letter per language, with their share."""
    words = frequencies.where(has_letter("lemma"))
    totals = words.groupBy("lang").agg(F.sum("occurrences").alias("_total"))
    top = top_k_per_group(words, ["lang"], [F.col("occurrences").desc(), F.col("lemma").asc()], k)
    # totals has one row per language; adaptive execution broadcasts it once
    # its stage has run, so nothing is computed twice to learn its size.
    return top.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("int").alias("rank"),
        "lemma",
        "occurrences",
        (F.col("occurrences") / F.col("_total")).alias("share"),
    )


def lemma_tfidf(lines: DataFrame) -> DataFrame:
    """tf x idf of each lemma in each line, within the line's model language.

    ``lines`` are unique on batch_id and line_key and have ``model_lang`` and ``lemmas``. They are read twice: once for
    the number of lines with each lemma, and once to weight what each line holds. A line's lemmas are counted within
    its row, so only the totals by language and lemma are shuffled. They are broadcast after a check of their size;
    beyond it, the counts are joined with them by a shuffle, whose hot lemmas adaptive execution splits.
    """
    items = F.inline(run_lengths("lemmas")).alias("lemma", "count", "length", "first")
    counts = lines.select(*LINE, F.col("model_lang").alias("lang"), items)
    totals = counts.groupBy("lang", "lemma").agg(F.count(F.lit(1)).alias("_df"), F.sum("first").alias("_first"))
    checkpoint_root(lines.sparkSession)
    totals = totals.checkpoint()
    n = totals.groupBy(F.col("lang").alias("_lang")).agg(F.sum("_first").alias("_n"))
    idf = totals.join(n, F.col("lang") == F.col("_lang")).select("lang", "lemma", F.log(F.col("_n") / F.col("_df")).alias("idf"))
    tf = F.col("count") / F.col("length")
    return counts.join(sized_broadcast(idf), ["lang", "lemma"]).select(
        *LINE, "lemma", "lang", "count", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tfidf")
    )


def unknown_tokens(tokens: DataFrame) -> DataFrame:
    """Word tokens with no lexicon entry, per model language: occurrences and lines."""
    unknown = tokens.where(has_letter("token") & ~F.col("known"))
    return unknown.groupBy(F.col("model_lang").alias("lang"), "token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct(*LINE).alias("lines")
    )


def top_unknown_tokens(unknown: DataFrame, k: int = 50) -> DataFrame:
    top = top_k_per_group(
        unknown, ["lang"], [F.col("occurrences").desc(), F.col("lines").desc(), F.col("token").asc()], k
    )
    return top.select("lang", F.col("rank").cast("int").alias("rank"), "token", "occurrences", "lines")


def _line_counts(tokens_outer: DataFrame) -> DataFrame:
    """Per line: tokens, word tokens, known word tokens and changed tokens (no exchange)."""
    word = has_letter("token")
    return tokens_outer.groupBy(*LINE, "lang", "model_lang").agg(
        F.count("pos").alias("tokens"),
        F.count(F.when(word, 1)).alias("word_tokens"),
        F.count(F.when(word & F.col("known"), 1)).alias("known"),
        F.count(F.when(F.col("lemma") != F.col("token"), 1)).alias("changed"),
    )


def _coverage(known: Column, words: Column) -> Column:
    return F.when(words > 0, known / words)


def lexicon_coverage(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Share of word tokens the lexicon knows, per model language.

    ``lines`` has the ``lang`` of every line that counts, with tokens or without; ``tokens`` are the token
    rows of these lines. Lines without a language form a row of their own.
    """
    counted = _line_counts(tokens).groupBy(F.col("model_lang").alias("_lang")).agg(
        *[F.sum(c).alias(c) for c in ("tokens", "word_tokens", "known", "changed")]
    )
    totals = lines.groupBy("lang").agg(F.count(F.lit(1)).alias("lines"))
    out = totals.join(counted, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "lang", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tokens", "word_tokens", "known", "changed")]
    )
    return out.withColumn("coverage", _coverage(F.col("known"), F.col("word_tokens")))


def lexicon_coverage_daily(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Coverage of word tokens per UTC day of submission and model language.

    A language whose daily coverage falls is receiving text that its lexicon
    does not know. ``lines`` has ``lang`` and ``submitted_at`` of every line that
    counts, with tokens or without; ``tokens`` are their token rows. Both are
    totalled by partial aggregates, however many lines one day holds.
    """
    word = has_letter("token")
    counted = tokens.groupBy(utc_day("submitted_at").alias("_day"), F.col("model_lang").alias("_lang")).agg(
        F.count(F.when(word, 1)).alias("word_tokens"),
        F.count(F.when(word & F.col("known"), 1)).alias("known"),
    )
    totals = lines.groupBy(utc_day("submitted_at").alias("day"), "lang").agg(F.count(F.lit(1)).alias("lines"))
    same = F.col("day").eqNullSafe(F.col("_day")) & F.col("lang").eqNullSafe(F.col("_lang"))
    out = totals.join(counted, same, "left").select(
        "day", "lang", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("word_tokens", "known")]
    )
    return out.withColumn("coverage", _coverage(F.col("known"), F.col("word_tokens")))


def lexicon_coverage_by_batch(current: DataFrame, tokens_outer: DataFrame) -> DataFrame:
    """Coverage per submitted batch over its current lines, with failed lines and languages.

    ``current`` holds the lemmatized current lines (with ``error``).
    """
    per_line = _line_counts(tokens_outer).select(*LINE, "tokens", "word_tokens", "known")
    lines = current.select(*LINE, "lang", "error").join(per_line, LINE, "left")
    out = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("error").alias("failed"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum("word_tokens"), F.lit(0)).alias("word_tokens"),
        F.coalesce(F.sum("known"), F.lit(0)).alias("known"),
        F.count_distinct("lang").alias("langs"),
    )
    return out.select(
        "batch_id", "lines", "failed", "tokens", "word_tokens", "known",
        _coverage(F.col("known"), F.col("word_tokens")).alias("coverage"), "langs",
    )


def lemma_form_usage(tokens: DataFrame) -> DataFrame:
    """Occurrences of each known surface form, per (model language, lemma, form)."""
    return tokens.where(F.col("known")).groupBy(F.col("model_lang").alias("lang"), "lemma", "token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def lemma_bigrams(lines: DataFrame) -> DataFrame:
    """Adjacent lemma pairs (both holding a letter) per model language.

    ``lines`` carry an ordered ``lemmas`` array per line; pairs are formed and
    marked inside the row, so that they are combined before the shuffle.
    """
    shifted = F.concat(F.slice("lemmas", 2, F.greatest(F.size("lemmas") - 1, F.lit(0))), F.array(F.lit(None).cast("string")))
    pairs = F.zip_with("lemmas", shifted, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    words = F.filter(pairs, lambda p: has_letter(p["first"]) & has_letter(p["second"]))
    rows = lines.select(F.col("model_lang").alias("lang"), F.inline(counted_items(words)).alias("pair", "new"))
    return rows.groupBy("lang", "pair.first", "pair.second").agg(F.count(F.lit(1)).alias("occurrences"), F.sum("new").alias("lines"))


def lines_with_equal_lemmas(lemmatized: DataFrame) -> DataFrame:
    """Groups of current lines with different raw texts but equal lemmatized texts.

    ``lemmatized`` carries model_lang, lemmatized, error and the raw ``text``.
    """
    ok = lemmatized.where(
        F.col("error").isNull() & F.col("lemmatized").isNotNull() & (F.col("lemmatized") != "")
    )
    out = ok.groupBy(F.col("model_lang").alias("lang"), "lemmatized").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("text").alias("texts")
    )
    return out.where(F.col("texts") >= 2)


def term_collision_losses(consolidated: DataFrame) -> DataFrame:
    """Consolidated lemmas where several terms collided, with the count the first-term rule drops."""
    return consolidated.where(F.col("variants") >= 2).select(
        "batch_id", "lang", "lemma", "term", "variants", "freq", "total",
        (F.col("total") - F.col("freq")).alias("lost"),
    )


def lemma_totals(items: DataFrame) -> DataFrame:
    """Totals per (raw lang, lemma) over all term tables, summing every term's count.

    ``items`` are the lemmatized per-table terms (before a representative is chosen).
    """
    return items.groupBy("lang", "lemma").agg(
        F.sum("freq").alias("total"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("term").alias("terms"),
    )
