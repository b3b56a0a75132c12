"""Consolidating term and n-gram frequency tables by lemma.

Each term or n-gram is lemmatized as a whole text. Rows of one table that
share a lemmatized form collapse into one row. The service this library
replaces keeps the count of the group's first term (smallest in UTF-16 code
unit order) and drops the others; that is the default policy here, and
policies that keep totals are offered beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import utf16_key
from lemmata.operators.lemmatize import lemmatize_rows
from lemmata.sources.lexicon import Lexicon

TERM_POLICIES = ("first", "sum")
NGRAM_POLICIES = ("first_times_variants", "first", "sum")


def lemmatized_items(
    counts: DataFrame, lexicon: Lexicon, item: str, by: Sequence[str], lang: str, extra_aggs: dict
) -> DataFrame:
    """Sum repeated items per table, then lemmatize each distinct item once.

    Items of a null language or one without a lexicon are dropped. The sum
    combines map-side, and the lemmatization regroups on the same key, so
    the key is shuffled once.
    """
    keys = [*by, item] if lang in by else [*by, lang, item]
    summed = (
        counts.where(F.col(item).isNotNull() & F.col("freq").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("freq").alias("freq"), *[agg.alias(name) for name, agg in extra_aggs.items()])
    )
    lem = lemmatize_rows(summed, lexicon, keys=keys, text=item, lang=lang, carry=["freq", *extra_aggs])
    return lem.where(F.col(lang).isNotNull() & F.col("error").isNull()).withColumnRenamed("lemmatized", "lemma")


def consolidate_term_counts(
    counts: DataFrame,
    lexicon: Lexicon,
    *,
    on_collision: str = "first",
    by: Sequence[str] = ("batch_id", "lang"),
    lang: str = "lang",
    term: str = "term",
) -> DataFrame:
    """Re-key term counts by lemma within each table identified by ``by``.

    Output: by, lemma, term (the group's first term), freq (its count under
    ``first``, or the group total under ``sum``), variants (distinct terms)
    and total (their summed counts).
    """
    if on_collision not in TERM_POLICIES:
        raise ValueError(f"on_collision must be one of {TERM_POLICIES}")
    lem = lemmatized_items(counts, lexicon, term, by, lang, {})
    group = [*by] if lang in by else [*by, lang]
    out = lem.groupBy(*group, "lemma").agg(
        F.min(F.struct(utf16_key(term).alias("k"), F.col(term).alias("term"), F.col("freq").alias("freq"))).alias("r"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("freq").alias("total"),
    )
    freq = F.col("r.freq") if on_collision == "first" else F.col("total")
    return out.select(
        *group, "lemma", F.col("r.term").alias(term), freq.alias("freq"), "variants", "total"
    )


def consolidate_ngram_counts(
    counts: DataFrame,
    lexicon: Lexicon,
    *,
    policy: str = "first_times_variants",
    by: Sequence[str] = ("batch_id", "lang"),
    lang: str = "lang",
    ngram: str = "ngram",
) -> DataFrame:
    """Re-key n-gram counts by lemmatized form within each table identified by ``by``.

    The representative is the group's smallest n-gram in UTF-16 code unit
    order. ``first_times_variants`` (the service's rule) gives its count times
    the number of variants; ``first`` its own count; ``sum`` the group total.
    Output: by, lemma, ngram, n, first_freq, variants, freq, total.
    """
    if policy not in NGRAM_POLICIES:
        raise ValueError(f"policy must be one of {NGRAM_POLICIES}")
    lem = lemmatized_items(counts, lexicon, ngram, by, lang, {"n": F.min("n")})
    group = [*by] if lang in by else [*by, lang]
    out = lem.groupBy(*group, "lemma").agg(
        F.min(
            F.struct(utf16_key(ngram).alias("k"), F.col(ngram).alias("ngram"), F.col("n"), F.col("freq").alias("freq"))
        ).alias("r"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("freq").alias("total"),
    )
    first = F.col("r.freq")
    freq = {"first_times_variants": first * F.col("variants"), "first": first, "sum": F.col("total")}[policy]
    return out.select(
        *group,
        "lemma",
        F.col("r.ngram").alias(ngram),
        F.col("r.n").alias("n"),
        first.alias("first_freq"),
        "variants",
        freq.alias("freq"),
        "total",
    )


def count_tokens(texts: DataFrame, *, text: str = "text", by: Sequence[str] = ("lang",)) -> DataFrame:
    """Term frequency table of the tokens of ``texts``: (by, term, freq), one row per exact token."""
    from lemmata.functions.text import tokenize

    tokens = texts.select(*by, F.explode(tokenize(text)).alias("term"))
    return tokens.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("freq"))


def count_token_pairs(texts: DataFrame, *, text: str = "text", by: Sequence[str] = ("lang",)) -> DataFrame:
    """Counts of adjacent token pairs: (by, first, second, freq), formed inside each row."""
    from lemmata.functions.text import tokenize

    toks = tokenize(text)
    n = F.size(toks)
    pairs = F.arrays_zip(F.slice(toks, 1, n - 1).alias("first"), F.slice(toks, 2, n - 1).alias("second"))
    rows = texts.where(n >= 2).select(*by, F.explode(pairs).alias("p"))
    return rows.groupBy(*by, F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("freq")
    )


def _lookup_column(df: DataFrame, lexicon: Lexicon, token: str, lang: str, out: str) -> DataFrame:
    from lemmata.functions.text import resolve_model, resolve_model_lang
    from lemmata.operators.lemmatize import lookup

    staged = df.withColumn("_model", resolve_model(lang)).withColumn("_model_lang", resolve_model_lang(lang))
    looked = lookup(staged.withColumnRenamed(token, "_tok"), lexicon, token="_tok")
    return looked.withColumnRenamed("_tok", token).withColumnRenamed("lemma", out).drop("known", "_model", "_model_lang")


def consolidate_token_counts(counts: DataFrame, lexicon: Lexicon, *, by: Sequence[str] = ("lang",),
                             lang: str = "lang") -> DataFrame:
    """Consolidate single-token counts by lemma with the first-term rule.

    Each term is one token, looked up by exact form (no re-tokenizing). Output:
    by, lemma, term, first_freq, variants, total.
    """
    looked = _lookup_column(counts, lexicon, "term", lang, "lemma")
    out = looked.groupBy(*by, "lemma").agg(
        F.min(F.struct(utf16_key("term").alias("k"), F.col("term"), F.col("freq"))).alias("r"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("freq").alias("total"),
    )
    return out.select(*by, "lemma", F.col("r.term").alias("term"), F.col("r.freq").alias("first_freq"),
                      "variants", "total")


def consolidate_pair_counts(pairs: DataFrame, lexicon: Lexicon, *, by: Sequence[str] = ("lang",),
                            lang: str = "lang") -> DataFrame:
    """Consolidate adjacent-pair counts by lemmatized pair with the service's n-gram rule.

    The pair's n-gram is its two tokens joined by one space, its lemma the two
    lemmas joined likewise. Output: by, lemma, ngram, first_freq, variants,
    freq (first_freq x variants) and total.
    """
    looked = _lookup_column(pairs, lexicon, "first", lang, "_l1")
    looked = _lookup_column(looked, lexicon, "second", lang, "_l2")
    grams = looked.select(
        *by,
        F.concat_ws(" ", "first", "second").alias("ngram"),
        F.concat_ws(" ", "_l1", "_l2").alias("lemma"),
        "freq",
    )
    out = grams.groupBy(*by, "lemma").agg(
        F.min(F.struct(utf16_key("ngram").alias("k"), F.col("ngram"), F.col("freq"))).alias("r"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("freq").alias("total"),
    )
    return out.select(*by, "lemma", F.col("r.ngram").alias("ngram"), F.col("r.freq").alias("first_freq"),
                      "variants", (F.col("r.freq") * F.col("variants")).alias("freq"), "total")
