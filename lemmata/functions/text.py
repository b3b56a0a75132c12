"""Column expressions for tokenizing, language resolution and ordering.

All functions return JVM-side column expressions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokenization rule: split on ASCII white space only (space, tab, LF, VT,
# FF, CR); in each piece a leading and a trailing run of . , ; : ! ? * ( ) " ' -
# become one token each and the middle stays whole. White space is spelled out
# so that the rule does not depend on a regex engine's idea of \s.
TOKEN_PATTERN = (
    r"""[.,;:!?*()"'-]+|[^ \t\n\x0B\f\r.,;:!?*()"'-](?:[^ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r.,;:!?*()"'-])?"""
)

# Model names and the language alias used when a caller language is resolved.
ENGLISH_MODEL = "lemma_antbnc"
DEFAULT_MODEL = "lemma"
LANGUAGE_ALIASES = {"no": "nb"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Ordered tokens of ``text``; null stays null and blank text gives []."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def resolve_model(lang: Column | str) -> Column:
    """Model name for a caller language: exact, case-sensitive match on 'en'."""
    lang = _col(lang)
    return F.when(lang.isNull(), F.lit(None).cast("string")).when(
        lang == F.lit("en"), F.lit(ENGLISH_MODEL)
    ).otherwise(F.lit(DEFAULT_MODEL))


def resolve_model_lang(lang: Column | str) -> Column:
    """Model language for a caller language; only the exact alias is mapped."""
    lang = _col(lang)
    out = lang
    for alias, target in LANGUAGE_ALIASES.items():
        out = F.when(lang == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def strip_ends(text: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 at both ends (Spark's trim keeps controls)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def has_letter(text: Column | str) -> Column:
    """True if the string holds at least one Unicode letter."""
    return _col(text).rlike(r"\p{L}")


def counted_items(items: Column, group: Callable[[Column], Column] = lambda x: x) -> Column:
    """The array ``items`` in order, as structs of ``item`` and ``first``, which is 1 for one item of each ``group`` and else 0.

    Summing ``first`` over rows counts the rows that hold a group, without bringing a row's items together by a key.
    Equal groups must be neighbours in the order of the items.
    """

    def marked(ordered: Column) -> Column:
        def mark(x: Column, i: Column) -> Column:
            again = (i > 0) & (group(F.get(ordered, i - 1)) == group(x))
            return F.struct(x.alias("item"), F.when(again, 0).otherwise(1).alias("first"))

        return F.transform(ordered, mark)

    # Sorted once for each row, not once for each item.
    return F.get(F.transform(F.array(F.array_sort(items)), marked), F.lit(0))


def run_lengths(items: Column | str) -> Column:
    """The different values of an array in order, as structs of ``item``, its ``count``, the array's ``length`` and
    ``first``, which is 1 for the first of them and else 0."""

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        # Evaluates ``value`` once for each row, not once for each item.
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def starts(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda x, i: F.struct(x.alias("item"), i.alias("at")))
        return F.filter(placed, lambda x: (x["at"] == 0) | (F.get(ordered, x["at"] - 1) != x["item"]))

    def counted(ordered: Column) -> Column:
        def count(runs: Column) -> Column:
            def run(x: Column, i: Column) -> Column:
                end = F.coalesce(F.get(runs, i + 1)["at"], F.size(ordered))
                return F.struct(
                    x["item"].alias("item"), (end - x["at"]).cast("long").alias("count"),
                    F.size(ordered).alias("length"), F.when(i == 0, 1).otherwise(0).alias("first"),
                )

            return F.transform(runs, run)

        return once(starts(ordered), count)

    return once(F.array_sort(_col(items)), counted)


def utf16_key(text: Column | str) -> Column:
    """Sort key giving UTF-16 code unit order (Spark strings sort by code point)."""
    return F.encode(_col(text), "UTF-16BE")


def is_blank(text: Column | str) -> Column:
    """True if the text holds no token under the tokenization rule."""
    return F.size(tokenize(text)) == 0


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
