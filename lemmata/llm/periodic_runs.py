"""Runs of words that repeat with a short period, found over a grammar of each text.

Frequent neighbours are paired again and again into named phrases, so that a text becomes a grammar. A run
crosses the middle of the smallest phrase that holds it. It is therefore enough to look for runs across the
middle of each different phrase once, and to copy them to all places where that phrase stands. What a
phrase cuts off at its ends is contained in the run that a larger phrase sees, and is dropped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lemmata.llm.words import SPACED, Words, hashed_words, mix, text_bytes

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Places ``[start, end)`` of a sequence where a phrase was made of two parts that meet at ``middle``."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


class Runs(NamedTuple):
    """Maximal stretches ``[start, end)`` of a sequence in which words ``period`` apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def pair_phrases(words: np.ndarray, text: np.ndarray) -> tuple[Phrases, np.ndarray]:
    """Re-Pair over several texts at once: the phrases made, and where the symbols left over start.

    In each round, every pair that stands twice or more in its text is replaced where it is more frequent
    than the pairs that overlap it. Phrases are named by a hash of their parts, so equal phrases have
    equal names in all texts.
    """
    symbol, start, text = words.copy(), np.arange(len(words)), text.astype(np.uint64)
    end = start + 1
    made = [Phrases(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    fresh = np.ones(len(words), bool)  # symbols whose pairs may be frequent
    while True:
        pairs = np.flatnonzero((text[:-1] == text[1:]) & (fresh[:-1] | fresh[1:]))
        names = mix(symbol[pairs] * _FACTOR + mix(symbol[pairs + 1]))
        _, which, counts = np.unique(names + mix(text[pairs]), return_inverse=True, return_counts=True)
        counts = counts[which]
        often = counts > 1
        pairs, names = pairs[often], names[often]
        if not len(pairs):
            return Phrases(*map(np.concatenate, zip(*made))), start
        weight = (np.minimum(counts[often], 1 << 22) << 40) | (names >> np.uint64(24)).astype(np.int64)
        weights = np.full(len(symbol) + 1, -1, np.int64)
        weights[pairs] = weight
        before = weights[pairs - 1]
        # A row of equal pairs, as in "a a a a", is replaced at every other place.
        row = np.maximum.accumulate(np.where(before == weight, 0, pairs))
        chosen = (before <= weight) & (weights[pairs + 1] <= weight) & ((pairs - row) % 2 == 0)
        taken, names = pairs[chosen], names[chosen]
        made.append(Phrases(names, start[taken], start[taken + 1], end[taken + 1]))
        symbol[taken], end[taken] = names, end[taken + 1]
        fresh[:] = False
        fresh[pairs] = True
        keep = np.ones(len(symbol), bool)
        keep[taken + 1] = False
        symbol, start, end, text, fresh = symbol[keep], start[keep], end[keep], text[keep], fresh[keep]


class Repeats:
    """Which stretches of 1, 2, 4, ... words stand again in the same text, and how far away."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.names: list[np.ndarray] = []  # of the stretch that starts at each word; 0 if it stands only once
        self.next: list[tuple[np.ndarray, np.ndarray]] = []  # starts of stretches, and words to the next equal one
        at, name, size = np.arange(len(words)), words, 1
        salt = mix(text.astype(np.uint64))
        while len(at):
            key = name + salt[at]
            order = np.argsort(key, kind="stable")
            same = key[order[1:]] == key[order[:-1]]
            first, second = order[:-1][same], order[1:][same]
            again = np.zeros(len(at), bool)
            again[first] = again[second] = True
            names = np.zeros(len(words), np.uint64)
            names[at[again]] = name[again] | np.uint64(1)
            self.names.append(names)
            self.next.append((at[first], at[second] - at[first]))
            at = at[again]
            at = at[at + 2 * size <= len(words)]
            at = at[(names[at + size] != 0) & (text[at] == text[at + size])]
            name = mix(names[at] * _FACTOR + names[at + size])
            size *= 2

    def extend(self, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1) equal those ``distance`` further on."""
        n, done = len(self.names[0]), np.zeros(len(at), np.int64)
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            here = at + done if step > 0 else at - done - size
            inside = (here >= 0) & (here + distance < n)
            x = names[np.where(inside, here, 0)]
            done += size * (inside & (x != 0) & (x == names[np.where(inside, here + distance, 0)]))
        return done


def find_runs(words: np.ndarray, text: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> Runs:
    """All maximal runs of several texts, whose words stand one after the other.

    ``words`` are 64-bit names of the words, ``text`` says which text each belongs to. A run has at least
    ``least_length`` words and ``least_repeats`` (4 or more) times its smallest period.
    """
    phrases, left_over = pair_phrases(words, text)
    # Between two words of a text lies the middle of exactly one phrase, or no phrase joins them. Of equal
    # phrases only the first is searched; words that no phrase joins are searched within the whole text.
    n = len(words)
    low, high = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    phrase = np.full(n + 1, -1, np.int64)
    _, first, which = np.unique(phrases.name, return_index=True, return_inverse=True)
    low[phrases.middle[first]], high[phrases.middle[first]] = phrases.start[first], phrases.end[first]
    phrase[phrases.middle[first]] = np.arange(len(first))
    low[left_over] = np.searchsorted(text, text[left_over], "left")
    high[left_over] = np.searchsorted(text, text[left_over], "right")

    # A run of 4 periods or more that crosses a middle holds, at one of five places before it, a stretch of
    # 1, 2, 4, ... words that is as long as the period but less than twice as long, and that stands again one
    # period later.
    repeats = Repeats(words, text)
    found = []
    for level, (at, distance) in enumerate(repeats.next):
        size = 1 << level
        near = (distance <= size) & (distance > size // 2)
        at, distance = at[near], distance[near]
        for k in range(5):
            middle = at + k * max(1, size // 2)
            inside = np.flatnonzero(middle < n)
            inside = inside[(low[middle[inside]] <= at[inside]) & (at[inside] < high[middle[inside]])]
            found.append((middle[inside], at[inside], distance[inside]))
    middle, at, period = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
    start = np.maximum(at - repeats.extend(at, period, -1), low[middle]) if len(at) else at
    end = np.minimum(at + repeats.extend(at, period, 1) + period, high[middle]) if len(at) else at
    good = (start < middle) & (middle < end) & (end - start >= np.maximum(least_length, least_repeats * period))
    middle, start, end, period = np.unique(np.stack([middle, start, end, period])[:, good], axis=1)

    # Runs of a phrase are copied to all its places.
    within = phrase[middle]
    alone = within < 0
    places = np.argsort(which, kind="stable")
    counts = np.bincount(which, minlength=1)
    firsts = np.cumsum(counts) - counts
    copies = np.repeat(np.flatnonzero(~alone), counts[within[~alone]])
    turn = np.arange(len(copies)) - np.repeat(np.cumsum(counts[within[~alone]]) - counts[within[~alone]], counts[within[~alone]])
    shift = phrases.start[places[firsts[within[copies]] + turn]] - low[middle[copies]]
    return _longest(
        np.concatenate([start[alone], start[copies] + shift]),
        np.concatenate([end[alone], end[copies] + shift]),
        np.concatenate([period[alone], period[copies]]),
    )


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """Without those that lie within another of the same period; by start, then period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (end.max(initial=0) + 1)
    keep = np.ones(len(end), bool)
    keep[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def _collapsed(words: Words, dropped: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The words that aren't dropped, joined by single spaces, for each text."""
    texts = len(words.starts) - 1
    text = words.text_of_word[~dropped]
    base = offsets[words.first_text : words.first_text + texts + 1] - offsets[words.first_text]
    begin, end = (x[~dropped] + base[text] for x in (words.begin, words.end))
    part = data[offsets[words.first_text] : offsets[words.first_text + texts]]
    joined = np.zeros(len(text), np.int64)  # one more byte, a space, where another word follows
    joined[:-1] = text[1:] == text[:-1]
    edges = np.zeros(len(part) + 2, np.int8)
    edges[begin] = 1
    edges[end + joined] -= 1
    out = part.copy()
    out[end[joined > 0]] = 0x20
    out = out[np.cumsum(edges, dtype=np.int8)[: len(part)] > 0]
    sizes = np.bincount(text, end - begin + joined, texts).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(ends), pa.py_buffer(out.tobytes())).cast(pa.string())


_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _runs_of_texts(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    out = []
    for words in hashed_words(texts, SPACED, lower=False):
        runs = find_runs(words.hashes, words.text_of_word)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, runs.start + runs.period, 1)
        np.add.at(change, runs.end, -1)
        collapsed = _collapsed(words, np.cumsum(change)[:-1] > 0, data, offsets)
        text = words.text_of_word[runs.start]
        values = pa.StructArray.from_arrays(
            [pa.array(x) for x in (runs.start - words.starts[text], runs.end - runs.start, runs.period)], ["start", "length", "period"]
        )
        ends = np.searchsorted(text, np.arange(len(words.starts)), "left").astype(np.int32)
        out.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), collapsed], ["runs", "collapsed"]))
    if not out:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.array([], pa.struct([("runs", pa.list_(kind)), ("collapsed", pa.string())]))
    return pa.concat_arrays(out)


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to rows with a ``text``.

    Words are what ASCII white space separates. A run is a longest stretch of six words or more that holds its
    smallest period four times or more; ``start`` counts words from 0, and runs are listed by start, then
    period. ``collapsed`` is the text without the repetitions: each run keeps its first period, and single
    spaces join the words. A null text counts as an empty one. Other columns are kept; columns named
    ``runs`` or ``collapsed`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    found = arrow_udf(_runs_of_texts, _FOUND)
    return docs.select(*kept, found(F.col("text")).alias("runs")).select(*kept, "runs.runs", "runs.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run, and checksums of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"])))
    first = F.get(longest, F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        first["start"].alias("start"),
        (-first["n"]).alias("length"),
        first["period"].alias("period"),
        F.expr("1000L").alias("thousand"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "start", "length", "period",
        F.expr("thousand * length div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
