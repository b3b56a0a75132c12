"""Checks of delivered and installed lexicons.

Conflicts, audit reasons, chains of forms whose lemma is again a form,
per-lexicon statistics, and the difference between the installed and the
refreshed lexicon.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lemmata.session import checkpoint_root, sized_broadcast
from lemmata.sources.lexicon import installing_files, usable_pairs

LEX_KEY = ["model", "lang", "form"]
ASCII_SPACE = r"[ \t\n\x0B\f\r]"


@F.pandas_udf(T.BooleanType())
def is_nfc(s: pd.Series) -> pd.Series:
    """True where the string is in Unicode normalization form C (null stays null)."""
    return s.map(lambda v: None if v is None else unicodedata.is_normalized("NFC", v))


def lexicon_conflicts(imports: DataFrame) -> DataFrame:
    """Forms that the delivered files map to more than one lemma, with lemmas and files."""
    out = usable_pairs(imports).groupBy(*LEX_KEY).agg(
        F.array_sort(F.collect_set("lemma")).alias("lemmas"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
    )
    out = out.withColumn("n_lemmas", F.size("lemmas"))
    return out.where(F.col("n_lemmas") >= 2)


def lexicon_audit(imports: DataFrame) -> DataFrame:
    """One reason per delivered line that installation drops or that looks wrong.

    Repeats are found by comparing each line's id with the smallest id of its
    (model, lang, form, lemma, file_name) group, computed as a partial
    aggregate, so a line delivered very many times is no harder than any
    other. The NFC test is the one per-row Python step (Arrow-batched).
    """
    dup_key = ["model", "lang", "form", "lemma", "file_name"]
    firsts = imports.groupBy(*dup_key).agg(F.min("import_id").alias("_first_id"))
    firsts = firsts.select(*[F.col(c).alias(f"_d_{c}") for c in dup_key], "_first_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in dup_key]
    joined = imports.join(sized_broadcast(firsts), cond, "left").drop(*[f"_d_{c}" for c in dup_key])
    form, lemma, model, lang = F.col("form"), F.col("lemma"), F.col("model"), F.col("lang")
    nfc = F.coalesce(is_nfc(form), F.lit(True)) & F.coalesce(is_nfc(lemma), F.lit(True))
    mismatch = ((lang == "en") & (model != "lemma_antbnc")) | ((lang != "en") & (model != "lemma"))
    reason = (
        F.when(form.isNull(), "null_form")
        .when(form == "", "empty_form")
        .when(lemma.isNull(), "null_lemma")
        .when(lemma == "", "empty_lemma")
        .when(form.rlike(f"^{ASCII_SPACE}|{ASCII_SPACE}\\z"), "padded_form")
        .when(~nfc, "not_nfc")
        .when(mismatch, "model_mismatch")
        .when(F.col("import_id") > F.col("_first_id"), "repeated")
    )
    return joined.select("import_id", "file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def lexicon_stats(imports: DataFrame, installed: DataFrame) -> DataFrame:
    """Size, lemmas, identity entries, richest lemma and dropped ambiguities per lexicon."""
    per_lemma = installed.groupBy("model", "lang", "lemma").agg(F.count(F.lit(1)).alias("_n"))
    richest = per_lemma.groupBy("model", "lang").agg(F.max("_n").alias("max_forms"), F.count(F.lit(1)).alias("lemmas"))
    sizes = installed.groupBy("model", "lang").agg(
        F.count(F.lit(1)).alias("forms"), F.count(F.when(F.col("form") == F.col("lemma"), 1)).alias("identity")
    )
    files = installing_files(imports)
    chosen = usable_pairs(imports).join(sized_broadcast(files), ["model", "lang", "file_name"], "left_semi")
    ambiguous = (
        chosen.groupBy(*LEX_KEY)
        .agg(F.count_distinct("lemma").alias("_k"))
        .groupBy("model", "lang")
        .agg(F.count(F.when(F.col("_k") > 1, 1)).alias("ambiguous_dropped"))
    )
    return (
        sizes.join(richest, ["model", "lang"])
        .join(ambiguous, ["model", "lang"], "left")
        .select(
            "model", "lang", "forms", "lemmas", "identity", "max_forms",
            F.coalesce("ambiguous_dropped", F.lit(0)).alias("ambiguous_dropped"),
        )
    )


def lexicon_revision_diff(installed: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Forms added, removed or changed between the installed and the refreshed lexicon."""
    old = installed.select(*LEX_KEY, F.col("lemma").alias("old_lemma"), F.lit(True).alias("_in_old"))
    new = refreshed.select(*LEX_KEY, F.col("lemma").alias("new_lemma"), F.lit(True).alias("_in_new"))
    both = old.join(new, LEX_KEY, "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(F.col("old_lemma") != F.col("new_lemma"), "changed")
    )
    return both.select(*LEX_KEY, change.alias("change"), "old_lemma", "new_lemma").where(F.col("change").isNotNull())


def lexicon_chains(lexicon: DataFrame) -> DataFrame:
    """Chains of form-to-lemma steps of length two or more, and cycles.

    Starting from every form, each round looks the current value up as a
    form with one join, for all chains at once. Chains that stop leave the
    working set; the loop ends when none is left. The working set is
    checkpointed each round so the plan does not grow with the chain length.
    """
    checkpoint_root(lexicon.sparkSession)
    lex = lexicon.select(
        F.col("model").alias("_m"), F.col("lang").alias("_l"), F.col("form").alias("_f"), F.col("lemma").alias("_next")
    )
    side = sized_broadcast(lex)
    active = lexicon.select(
        "model", "lang", "form", F.col("form").alias("cur"), F.array().cast("array<string>").alias("seen"),
        F.lit(0).alias("depth"),
    )
    done = []
    while True:
        step = active.join(
            side, (active["model"] == side["_m"]) & (active["lang"] == side["_l"]) & (active["cur"] == side["_f"]), "left"
        ).select("model", "lang", "form", "cur", "seen", "depth", "_next")
        nxt = F.col("_next")
        stops = nxt.isNull() | (nxt == F.col("cur"))
        cycles = ~stops & (F.array_contains("seen", nxt) | (nxt == F.col("form")))
        step = step.withColumn("_state", F.when(stops, "stop").when(cycles, "cycle").otherwise("go")).checkpoint()
        done.append(
            step.where(F.col("_state") == "stop").select(
                "model", "lang", "form", F.col("cur").alias("root"), "depth", F.lit(False).alias("cyclic")
            )
        )
        done.append(
            step.where(F.col("_state") == "cycle").select(
                "model", "lang", "form", F.lit(None).cast("string").alias("root"), F.lit(None).cast("int").alias("depth"),
                F.lit(True).alias("cyclic"),
            )
        )
        active = step.where(F.col("_state") == "go").select(
            "model", "lang", "form", nxt.alias("cur"), F.concat("seen", F.array("cur")).alias("seen"),
            (F.col("depth") + 1).alias("depth"),
        )
        if active.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.where(F.col("cyclic") | (F.col("depth") >= 2)).select(
        "model", "lang", "form", "root", F.col("depth").cast("int").alias("depth"), "cyclic"
    )
