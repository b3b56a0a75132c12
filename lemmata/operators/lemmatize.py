"""Lemmatization as DataFrame operations: tokenize and look up.

A text is lemmatized within its row: the lexicon is handed to every task as
one value, indexed by hash, so no token leaves its row. Token rows, for
statistics, are joined with the lexicon on ``(model, model_lang, form)``; the
lexicon side is broadcast when its row count is within bounds. A lexicon too
large for either is joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lemmata.functions.text import resolve_model, resolve_model_lang, strip_ends, tokenize
from lemmata.session import DEFAULT_BROADCAST_ROWS, checkpoint_root, fits_broadcast
from lemmata.sources.lexicon import Lexicon

RECORD_KEYS = ("batch_id", "line_key")
UNKNOWN_LANG = "unknown_lang"


def latest_first(ts: str, text: str) -> Column:
    """Order key whose minimum is the latest row; ties take the smallest text, null last."""
    return F.struct(
        (-F.unix_micros(F.col(ts))).alias("_neg_ts"),
        F.col(text).isNull().alias("_text_null"),
        F.col(text).alias("_text_order"),
    )


def latest_rows(records: DataFrame, keys: Sequence[str], ts: str, text: str) -> DataFrame:
    """One row per key by a grouped minimum, which combines copies of a key before the shuffle."""
    others = [c for c in records.columns if c not in keys]
    order = latest_first(ts, text)
    w = F.min(F.struct(*[order[f] for f in ("_neg_ts", "_text_null", "_text_order")], *[F.col(c) for c in others]))
    return records.groupBy(*keys).agg(w.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in others])


def current_records(
    records: DataFrame,
    keys: Sequence[str] = RECORD_KEYS,
    ts: str = "submitted_at",
    text: str = "text",
) -> DataFrame:
    """Keep one row per key: the latest ``ts``; ties by smallest text, null last.

    Only rows whose key occurs more than once are compared, so the others, with
    their texts, are neither sorted nor shuffled. The repeated keys are found
    first, from the key columns alone. If they are too many to broadcast, all
    rows are grouped by key.
    """
    checkpoint_root(records.sparkSession)
    repeated = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = repeated.select(*[F.col(k).alias(f"_again_{k}") for k in keys]).checkpoint()
    if not fits_broadcast(repeated, DEFAULT_BROADCAST_ROWS):
        return latest_rows(records, keys, ts, text)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_again_{k}")) for k in keys])
    alone = records.join(F.broadcast(repeated), same, "left_anti")
    latest = latest_rows(records.join(F.broadcast(repeated), same, "left_semi"), keys, ts, text)
    return alone.select(*latest.columns).union(latest)


def _with_pairs(df: DataFrame, lexicon: Lexicon, lang: str, at: str | None) -> DataFrame:
    """Add ``_model``, ``_model_lang`` and the lexicon's matching pair, whose ``_lp_model`` is null without one."""
    out = df.withColumn("_model", resolve_model(lang)).withColumn("_model_lang", resolve_model_lang(lang))
    pairs = lexicon.pairs()
    same = (out["_model"] == pairs["_lp_model"]) & (out["_model_lang"] == pairs["_lp_lang"])
    if at is not None:
        same &= out[at] >= pairs["_lp_since"]
    return out.join(pairs, same, "left")


def annotate_language(df: DataFrame, lexicon: Lexicon, lang: str = "lang", at: str | None = None) -> DataFrame:
    """Add ``_model``, ``_model_lang`` and ``_has_lex`` (a lexicon exists for the pair, at time ``at`` if given)."""
    out = _with_pairs(df, lexicon, lang, at)
    return out.withColumn("_has_lex", F.col("_lp_model").isNotNull()).drop(*lexicon.pairs().columns)


def lookup(tokens: DataFrame, lexicon: Lexicon, token: str = "token", at: str | None = None) -> DataFrame:
    """Add ``lemma`` (the lexicon's lemma, else the token) and ``known`` to token rows.

    ``tokens`` must carry ``_model`` and ``_model_lang``. Matching is exact. With ``at``, the lexicon is a
    :class:`~lemmata.sources.lexicon.LexiconHistory` and each row takes the lemma in force at that time.
    """
    side = lexicon.join_side()
    cond = (
        (tokens["_model"] == side["_lx_model"])
        & (tokens["_model_lang"] == side["_lx_lang"])
        & (tokens[token] == side["_lx_form"])
    )
    if at is not None:
        cond &= (tokens[at] >= side["_lx_since"]) & (side["_lx_until"].isNull() | (tokens[at] < side["_lx_until"]))
    joined = tokens.join(side, cond, "left")
    return joined.withColumn("lemma", F.coalesce(F.col("_lx_lemma"), F.col(token))).withColumn(
        "known", F.col("_lx_form").isNotNull()
    ).drop(*side.columns)


def token_rows(
    df: DataFrame,
    lexicon: Lexicon,
    *,
    keys: Sequence[str],
    text: str = "text",
    lang: str = "lang",
    carry: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """One row per token of the lemmatizable rows of ``df``, with its lemma.

    Rows with a null language, a null text, or a language without a lexicon
    give no token rows; a text with no tokens gives none either, unless
    ``outer`` is set, in which case it gives one row with null pos and token.
    Output: keys, carry, ``lang``, ``model_lang``, ``pos``, ``token``,
    ``lemma``, ``known``.
    """
    ann = annotate_language(df, lexicon, lang)
    ok = ann.where(F.col(lang).isNotNull() & F.col("_has_lex") & F.col(text).isNotNull())
    carried = [c for c in carry if c not in keys and c != lang]
    lang_cols = [] if lang in keys else [lang]
    exploded = ok.select(
        *keys, *carried, *lang_cols, "_model", "_model_lang",
        (F.posexplode_outer if outer else F.posexplode)(tokenize(text)).alias("pos", "token"),
    )
    return lookup(exploded, lexicon).select(
        *keys,
        *carried,
        *lang_cols,
        F.col("_model_lang").alias("model_lang"),
        "pos",
        "token",
        "lemma",
        "known",
    )


def lemmatize_rows(
    df: DataFrame,
    lexicon: Lexicon,
    *,
    keys: Sequence[str],
    text: str = "text",
    lang: str = "lang",
    carry: Sequence[str] = (),
    at: str | None = None,
    unknown_error: bool = True,
) -> DataFrame:
    """Lemmatize each row of ``df`` (unique on ``keys``); one output row per input row.

    Output: keys, ``lang``, carry, ``model_lang``, ``lemmas`` (array, null when
    the row is not lemmatized), ``lemmatized`` and ``error``.

    * null language: the text unchanged, no error;
    * no lexicon for the resolved (model, model_lang): null, ``unknown_lang``;
    * null text: null, no error;
    * otherwise the lemmas joined by single spaces, stripped of U+0000-U+0020
      at both ends; a text without tokens gives ''.

    Without ``unknown_error``, a text whose language has no lexicon is tokenized and
    keeps its tokens. With ``at``, one of ``keys`` or ``carry``, the lexicon is a
    :class:`~lemmata.sources.lexicon.LexiconHistory`, used as it stood at that time.

    Lemmas are looked up within the row, so rows are neither taken apart nor
    shuffled. Only a lexicon too large for that is joined with token rows, which
    carry nothing but ``keys`` and are put together again by them.
    """
    carried = [c for c in carry if c not in keys and c != lang]
    lang_cols = [] if lang in keys else [lang]
    # A join comes last, so that the lookup below works on plain columns (see Lexicon.with_lemmas).
    ann = _with_pairs(df, lexicon, lang, at)
    lang_c, text_c = F.col(lang), F.col(text)
    served = F.col("_lp_model").isNotNull() if unknown_error else F.lit(True)
    tokens = F.when(lang_c.isNotNull() & served & text_c.isNotNull(), tokenize(text_c))
    if lexicon.is_shared():
        found = lexicon.with_lemmas(ann, tokens, "_lemmas", "_model", "_model_lang", at)
    else:
        found = _joined_lemmas(ann, tokens, lexicon, keys, at)
    return found.select(
        *keys,
        *lang_cols,
        *carried,
        F.col("_model_lang").alias("model_lang"),
        F.col("_lemmas").alias("lemmas"),
        F.when(lang_c.isNull(), text_c).otherwise(strip_ends(F.array_join("_lemmas", " "))).alias("lemmatized"),
        F.when(lang_c.isNotNull() & ~served, F.lit(UNKNOWN_LANG)).alias("error"),
    )


def lines_with_lemmas(
    df: DataFrame, lexicon: Lexicon, *, keys: Sequence[str], text: str = "text", lang: str = "lang", carry: Sequence[str] = ()
) -> DataFrame:
    """The lemmatizable rows of ``df`` with keys, carry, ``model_lang``, ``text`` and their ordered ``lemmas``, one for each token.

    Rows are chosen by their language and text alone, so that no lemma is looked up twice.
    """
    usable = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    out = lemmatize_rows(usable, lexicon, keys=keys, text=text, lang=lang, carry=[*carry, text]).where(F.col("error").isNull())
    return out.select(*keys, *carry, "model_lang", text, "lemmas")


def _joined_lemmas(rows: DataFrame, tokens: Column, lexicon: Lexicon, keys: Sequence[str], at: str | None) -> DataFrame:
    """Add ``_lemmas``, the lemmas of ``tokens``, by a join of token rows with the lexicon.

    ``rows`` are read twice, so they are stored first: ids given to rows must be the same both times.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    times = [] if at is None or at in keys else [at]
    exploded = rows.select(*keys, *times, "_model", "_model_lang", F.posexplode(tokens).alias("pos", "token"))
    grouped = lookup(exploded, lexicon, at=at).groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "lemma"))), lambda x: x["lemma"]).alias("_found")
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    none = F.when(tokens.isNotNull(), F.array().cast("array<string>"))
    return rows.join(grouped, same, "left").withColumn("_lemmas", F.coalesce("_found", none))


def lemmatize_records(records: DataFrame, lexicon: Lexicon, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Lemmatize the current version of every keyed line, keeping the caller's keys.

    Output: batch_id, line_key, lang, submitted_at, lemmatized, error.
    """
    current = current_records(records, keys)
    out = lemmatize_rows(current, lexicon, keys=keys, carry=["submitted_at"])
    return out.select(*keys, "lang", "submitted_at", "lemmatized", "error")


def with_row_id(df: DataFrame, name: str = "_rid") -> DataFrame:
    """Give every row its own id, so that identical rows stay apart."""
    return df.withColumn(name, F.monotonically_increasing_id())
