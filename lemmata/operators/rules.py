"""Suffix rules learned from a lexicon, to guess lemmas of forms it lacks.

Every (form, lemma) pair gives one rewrite rule: remove the form's ending
after the longest common prefix, append the lemma's ending. The rule is
filed under the form's last characters, from the removed ending alone up
to ``CONTEXT`` more characters, so that specific contexts can outvote
generic ones. For each (model, lang, suffix) the most frequent rule wins.
A new form takes the rule of its longest suffix that has one.

Learning is two aggregations over the lexicon. Guessing joins the distinct
unknown forms with the rule table (broadcast when its size allows) and
keeps the longest match per form, so token occurrences are never shuffled
for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import has_letter
from lemmata.operators.analysis import top_k_per_group
from lemmata.session import sized_broadcast

CONTEXT = 3
TEST_SHARE = 5  # one form in five is held out when accuracy is measured


def _common_prefix_length(a: Column, b: Column) -> Column:
    ca, cb = F.split(a, ""), F.split(b, "")
    m = F.least(F.length(a), F.length(b))
    same = F.zip_with(F.slice(ca, 1, m), F.slice(cb, 1, m), lambda x, y: x == y)
    first_diff = F.array_position(same, False)
    return F.when(first_diff == 0, m).otherwise(first_diff - 1).cast("int")


def learn_rules(lexicon: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Rule table (model, lang, suffix, strip, append, support) from (model, lang, form, lemma)."""
    lcp = _common_prefix_length(F.col("form"), F.col("lemma"))
    pairs = lexicon.select("model", "lang", "form", "lemma", lcp.alias("_lcp")).select(
        "model", "lang", "form",
        (F.length("form") - F.col("_lcp")).alias("strip"),
        F.expr("substring(lemma, _lcp + 1)").alias("append"),
    )
    top = F.least(F.length("form"), F.col("strip") + F.lit(context))
    keyed = pairs.select(
        "model", "lang", "strip", "append",
        F.explode(F.sequence(F.col("strip"), top)).alias("_j"), "form",
    ).select("model", "lang", F.expr("right(form, _j)").alias("suffix"), "strip", "append")
    counts = keyed.groupBy("model", "lang", "suffix", "strip", "append").agg(F.count(F.lit(1)).alias("support"))
    best = top_k_per_group(
        counts, ["model", "lang", "suffix"],
        [F.col("support").desc(), F.col("strip").asc(), F.col("append").asc()], 1,
    )
    return best.select("model", "lang", "suffix", "strip", "append", "support")


def guess_lemmas(forms: DataFrame, rules: DataFrame) -> DataFrame:
    """Guess a lemma for each distinct (model, lang, form) of ``forms`` from ``rules``.

    Output: model, lang, form, lemma, suffix_length. Forms with no matching
    rule keep themselves as lemma.
    """
    distinct = forms.select("model", "lang", "form").distinct()
    cand = distinct.select(
        "model", "lang", "form",
        F.explode(F.sequence(F.lit(0), F.length("form"))).alias("_j"),
    ).withColumn("suffix", F.expr("right(form, _j)"))
    side = sized_broadcast(rules.select("model", "lang", "suffix", "strip", "append"))
    matched = cand.join(side, ["model", "lang", "suffix"]).where(F.col("strip") <= F.length("form"))
    best = matched.groupBy("model", "lang", "form").agg(F.max(F.struct("_j", "strip", "append")).alias("r"))
    guessed = best.select(
        "model", "lang", "form",
        F.concat(F.expr("substring(form, 1, length(form) - r.strip)"), F.col("r.append")).alias("lemma"),
        F.col("r._j").alias("suffix_length"),
    )
    return distinct.join(guessed, ["model", "lang", "form"], "left").select(
        "model", "lang", "form", F.coalesce("lemma", "form").alias("lemma"),
        F.coalesce("suffix_length", F.lit(-1)).alias("suffix_length"),
    )


def held_out_accuracy(lexicon: DataFrame, context: int = CONTEXT, test_share: int = TEST_SHARE) -> DataFrame:
    """Learn on four fifths of each lexicon (split by a hash of the form), test on the rest.

    Output per (model, lang): rules learned on the training part, train and
    test sizes, correct guesses, accuracy, and the accuracy of keeping the
    form unchanged, for comparison.
    """
    held = F.pmod(F.xxhash64("model", "lang", "form"), F.lit(test_share)) == 0
    train = lexicon.where(~held)
    test = lexicon.where(held)
    rules = learn_rules(train, context)
    guesses = guess_lemmas(test, rules).withColumnRenamed("lemma", "guess")
    scored = test.join(guesses, ["model", "lang", "form"])
    acc = scored.groupBy("model", "lang").agg(
        F.count(F.lit(1)).alias("test_forms"),
        F.count(F.when(F.col("guess") == F.col("lemma"), 1)).alias("correct"),
        F.count(F.when(F.col("form") == F.col("lemma"), 1)).alias("_identity"),
    )
    sizes = lexicon.groupBy("model", "lang").agg(F.count(F.when(~held, 1)).alias("train_forms"))
    n_rules = rules.groupBy("model", "lang").agg(F.count(F.lit(1)).alias("rules"))
    out = sizes.join(acc, ["model", "lang"], "left").join(n_rules, ["model", "lang"], "left")
    return out.select(
        "model", "lang",
        F.coalesce("rules", F.lit(0)).alias("rules"), "train_forms",
        F.coalesce("test_forms", F.lit(0)).alias("test_forms"), F.coalesce("correct", F.lit(0)).alias("correct"),
        (F.col("correct") / F.col("test_forms")).alias("accuracy"),
        (F.col("_identity") / F.col("test_forms")).alias("identity_accuracy"),
    )


def fallback_lexicon(lexicon: DataFrame, tokens: DataFrame) -> DataFrame:
    """The lexicon plus guessed entries for unknown word tokens of ``tokens``.

    ``tokens`` are token rows with columns model, lang (the model
    language), token and a ``known`` flag.
    """
    unknown = tokens.where(~F.col("known") & has_letter("token")).select(
        "model", "lang", F.col("token").alias("form")
    )
    guesses = guess_lemmas(unknown, learn_rules(lexicon)).select("model", "lang", "form", "lemma")
    return lexicon.select("model", "lang", "form", "lemma").unionByName(guesses)
