"""Known forms that an unknown token may be a misspelling of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import has_letter, resolve_model
from lemmata.session import checkpoint_root


def _shortened(text: str) -> Column:
    """Hashes of a text and of all texts that it gives without one of its characters."""
    return F.expr(
        f"array_distinct(array_prepend(transform(sequence(1, char_length({text})), i -> xxhash64(concat(left({text}, i - 1), substr({text}, i + 1)))), xxhash64({text})))"
    )


def suggest_known_forms(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each unknown token, the most used form that one inserted, deleted or replaced character away.

    ``tokens`` are token rows with ``known``. Two texts that are one edit apart give the same text when one
    character is left out of either or both, so candidates come from an equi-join on such shortened texts and are
    then compared exactly. Only tokens as long as some form, give or take one character, are shortened. Ties go
    to the smallest form. Tokens without a candidate give no row.
    """
    checkpoint_root(tokens.sparkSession)
    used = tokens.groupBy(F.col("model_lang").alias("lang"), "token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max("known").alias("known")
    ).checkpoint()
    forms = lexicon.where(F.col("model") == resolve_model("lang")).select("lang", "form", "lemma")
    lengths = forms.groupBy("lang").agg(F.min(F.length("form")).alias("shortest"), F.max(F.length("form")).alias("longest"))
    unknown = used.where(~F.col("known") & has_letter("token")).join(lengths, "lang")
    unknown = unknown.where(F.length("token").between(F.col("shortest") - 1, F.col("longest") + 1))
    left = unknown.select("lang", "token", "occurrences", F.explode(_shortened("token")).alias("key"))
    right = forms.select("lang", "form", "lemma", F.explode(_shortened("form")).alias("key"))
    near = left.join(right, ["lang", "key"]).drop("key").where(F.levenshtein("token", "form", 1) == 1).distinct()
    usage = used.select("lang", F.col("token").alias("form"), F.col("occurrences").alias("usage"))
    ranked = near.join(usage, ["lang", "form"], "left").fillna(0, ["usage"])
    best = F.min(F.struct((-F.col("usage")).alias("order"), "form", "usage", "lemma")).alias("best")
    return ranked.groupBy("lang", "token", "occurrences").agg(F.count(F.lit(1)).alias("candidates"), best).select(
        "lang", "token", "occurrences", "candidates", "best.form", "best.usage", "best.lemma"
    )
