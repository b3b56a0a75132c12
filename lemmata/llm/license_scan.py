"""Find licence notices in texts by the rare words of known notices.

Each notice is indexed under those of its words that fewest documents contain. Where a text has such
words, their positions tell where the notice would start; starts on which enough words agree are
verified by the notice's key phrase. Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.llm.tables import read_documents


class Notice(NamedTuple):
    """A licence notice in lower-case words; ``key`` is a part of ``text`` that must stand in its place."""

    label: str
    text: str
    key: str


#: Opening sentences and usual references of widespread licences.
NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl", "this work is licensed under the gnu general public license version", "gnu general public license"),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: Licence names that count wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

WORDS = "__words_of_text"


def alphanumeric_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters in lower case; none for null."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def _word_array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def rare_words(words: DataFrame, notices: Sequence[Notice], each: int) -> list[list[str]]:
    """For each notice, those ``each`` of its words that the fewest texts contain."""
    vocabulary = sorted({w for notice in notices for w in notice.text.split()})
    present = words.select(F.explode(F.array_intersect(WORDS, _word_array(vocabulary))).alias("word"))
    found = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}  # a row for each notice word at most
    return [sorted(dict.fromkeys(n.text.split()), key=lambda w: (found.get(w, 0), w))[:each] for n in notices]


def _starts(notice: Notice, rare: list[str], places: Column, words: Column) -> Column:
    """Where the notice starts in a text: half of its rare words agree, and the key phrase is there.

    ``places`` are the rare words of all notices in the text with their positions.
    """
    text = notice.text.split()
    enough = -(-len(rare) // 2)

    def starts_by(word: str, k: int) -> Column:
        return F.transform(F.filter(places, lambda p: p["word"] == word), lambda p: p["at"] - k)

    at = F.flatten(F.array(*[starts_by(word, k) for word in rare for k in range(len(text)) if text[k] == word]))
    agreed = F.transform(
        F.array(F.sort_array(at)), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + enough - 1)))
    )[0]
    key = notice.key.split()
    offset = next(k for k in range(len(text)) if text[k : k + len(key)] == key)

    def has_key(start: Column) -> Column:
        same = F.lit(True)
        for k, word in enumerate(key):
            same = same & F.coalesce(F.get(words, start + offset + k) == word, F.lit(False))
        return same

    return F.filter(agreed, has_key)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, rare: int = 4) -> DataFrame:
    """Add ``notices``: an array of ``label``, ``start`` (in words, below 0 if cut) and ``share`` for each notice found.

    ``share`` is how much of the notice's text stands in its place. Null and empty texts have no notices.
    A column named ``notices`` is replaced; the words of the text are left in a column for further use.
    """
    # Explode computes the words once for each row, whatever uses them below.
    words = docs.drop("notices").select("*", F.explode(F.array(alphanumeric_words(F.col("text")))).alias(WORDS))
    index = rare_words(words, notices, rare)
    every = _word_array(sorted({w for own in index for w in own}))
    own = F.col(WORDS)
    placed = F.filter(
        F.transform(own, lambda w, i: F.when(F.array_contains(every, w), F.struct(w.alias("word"), i.alias("at")))),
        lambda p: p.isNotNull(),
    )
    nothing = F.array().cast("array<struct<word:string,at:int>>")
    # Most texts have no rare word at all and stop here.
    words = words.select("*", F.explode(F.array(F.when(F.arrays_overlap(own, every), placed).otherwise(nothing))).alias("__places"))

    def found(notice: Notice, rare_of: list[str]) -> Column:
        text = notice.text.split()

        def share(start: Column) -> Column:
            held = sum((F.coalesce(F.get(own, start + k) == w, F.lit(False)).cast("int") for k, w in enumerate(text)), F.lit(0))
            return held / F.lit(float(len(text)))

        starts = _starts(notice, rare_of, F.col("__places"), own)
        return F.transform(starts, lambda s: F.struct(F.lit(notice.label).alias("label"), s.alias("start"), share(s).alias("share")))

    every_notice = F.flatten(F.array(*[found(n, r) for n, r in zip(notices, index, strict=True)]))
    none = F.array().cast("array<struct<label:string,start:int,share:double>>")
    return words.withColumn("notices", F.when(F.size("__places") > 0, every_notice).otherwise(none)).drop("__places")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    found = find_notices(read_documents(spark, data_dir).select("doc_id", "text"))
    own = F.col(WORDS)

    def stands(phrase: list[str], i: Column) -> Column:
        same = F.get(own, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            same = same & F.coalesce(F.get(own, i + k) == word, F.lit(False))
        return same

    # All phrases end with the same word; texts without it need no closer look.
    last = {phrase.split()[-1] for phrase in PHRASES}

    def label_at(i: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            out = F.when(stands(phrase.split(), i), name).otherwise(out)
        return out

    hits = F.filter(F.transform(own, lambda w, i: F.struct(i.alias("at"), label_at(i).alias("label"))), lambda x: x["label"].isNotNull())
    none = F.array().cast("array<struct<at:int,label:string>>")
    named = F.when(F.arrays_overlap(own, _word_array(sorted(last))), hits).otherwise(none)
    rows = found.select("doc_id", F.size(own).cast("long").alias("n_words"), "notices", F.explode(F.array(named)).alias("named"))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.at").cast("long").alias("first_word"),
        F.array_max("named.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named.label", "notices.label")), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("notices.share"), F.lit(0.0)), F.when(F.size("named") > 0, 0.5).otherwise(0.0)
        ).alias("score"),
    )
