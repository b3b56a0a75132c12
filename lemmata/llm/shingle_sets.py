"""Shingle sets of texts and the partition signatures that find similar sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lemmata.llm.words import SPACED, Words, hashed_words, mix, windows


class Sets(NamedTuple):
    """Distinct shingles of consecutive texts, ordered by text and value."""

    text: np.ndarray
    shingle: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def shingle_sets(words: Words, size: int) -> Sets:
    """Each text's distinct runs of ``size`` words; a shorter text that isn't empty is one run."""
    shingles, texts = [], []
    for n in range(1, size + 1):
        hashes, whole = windows(words, n)
        text = words.text_of_word[: len(hashes)]
        own = whole & ((words.counts[text] == n) | (n == size))
        shingles.append(hashes[own])
        texts.append(text[own])
    shingles, of = np.concatenate(shingles), np.concatenate(texts)
    order = np.lexsort((shingles, of))
    shingles, of = shingles[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    shingles, of = shingles[new], of[new]
    return Sets(of, shingles, np.searchsorted(of, np.arange(len(words.counts) + 1)))


#: Sizes of one band lie within this factor of each other, or a larger one if less similar sets are to be found.
BAND = 1.3
#: A segment with fewer shingles is equal in many sets by chance.
TELLING = 2
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 8


def _band_tops(largest: int, percent: int) -> np.ndarray:
    """The largest size of each band; similar sets are in the same band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND), 100 * tops[-1] // percent))
    return np.array(tops)


def most_differences(smaller: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles that only one of two sets has, if they are similar and the smaller has so many."""
    both = smaller + 100 * smaller // percent
    return (100 - percent) * both // (100 + percent)


def _totals(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.add.at(out, at, values)
    return out


def signatures(sets: Sets, percent: int, costly: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two sets have one in common if ``100 * intersection >= percent * union``.

    Two sets of one size band differ in at most d shingles. The universe of shingles is dealt over
    d + 1 segments, so that at least one segment of such a pair is equal; each segment's content is a
    key. A segment with few shingles would meet too many others. It is used together with the next
    segment, which may then differ by one shingle: its key is taken with and without each of them. No
    pair is lost by this: if every equal segment is such a one and each of their next segments
    differs by two or more, the pair differs in more than d shingles.

    The same holds for any rule by which a segment's content counts as telling little. With ``costly``,
    sorted keys that too many sets have, only the keys that take their place are returned.

    Returns the texts and their keys. A set also gets the keys of the band below if sets of that band
    can be similar to it.
    """
    sizes = sets.sizes
    tops = _band_tops(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(tops, sizes)
    texts, keys = [], []
    for lower in (0, 1):
        scheme = np.maximum(band - lower, 0)
        top = tops[scheme]
        used = (sizes > 0) & ((lower == 0) | ((band > 0) & (percent * sizes <= 100 * top)))
        parts = np.where(used, most_differences(top, percent) + 1, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        of = used[sets.text]
        text, shingle = sets.text[of], mix(sets.shingle[of] + np.uint64(11))
        segment = first[text] + (shingle % parts[text].astype(np.uint64)).astype(np.int64)
        value = mix(shingle + np.uint64(13))
        content = _totals(value, segment, first[-1])
        held = np.bincount(segment, minlength=first[-1])
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(first[-1]) - first[owner]
        name = mix((scheme[owner] * 2**32 + place).astype(np.uint64) + np.uint64(17))
        after = np.where(place + 1 < parts[owner], np.arange(first[-1]) + 1, first[owner])
        by_size = (held < TELLING) & (parts[owner] > 1)
        own = mix(content + name)
        weak = by_size if costly is None else by_size | np.isin(own, costly)
        if costly is None:
            texts.append(owner[~weak])
            keys.append(own[~weak])

        def add(weak_segment: np.ndarray, text: np.ndarray, key: np.ndarray) -> None:
            # Keys that already stand for two segments can't be replaced again and stay.
            kept = slice(None) if costly is None else ~by_size[weak_segment] | np.isin(key, costly)
            texts.append(text[kept])
            keys.append(key[kept])

        pair = mix(content + name + np.uint64(19))
        segments = np.flatnonzero(weak)
        add(segments, owner[segments], mix(content[after[segments]] + pair[segments]))
        before = np.full(first[-1], -1)
        before[after[segments]] = segments
        near = before[segment] >= 0
        weak_of = before[segment[near]]
        add(weak_of, text[near], mix(content[segment[near]] - value[near] + pair[weak_of]))
    return np.concatenate(texts), np.concatenate(keys)


def sketches(sets: Sets) -> np.ndarray:
    """For each text, SKETCH_WORDS words of bits, each telling whether an odd number of shingles falls to it.

    A shingle that only one of two sets has changes one bit, so the sketches of two sets differ in no
    more bits than the sets have differences.
    """
    out = np.zeros((len(sets.starts) - 1, SKETCH_WORDS), np.uint64)
    bit = mix(sets.shingle + np.uint64(23)) % np.uint64(64 * SKETCH_WORDS)
    np.bitwise_xor.at(out, (sets.text, (bit // np.uint64(64)).astype(np.int64)), np.uint64(1) << (bit % np.uint64(64)))
    return out


def whole_sketches(sets: Sets) -> pa.Array:
    """Sketches as above, but each with at least two bits for each shingle, as binary values.

    Even sets of many thousand shingles can be told apart by them. Their lengths are powers of two.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sets.sizes, 32) / 32)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(words)])
    out = np.zeros(first[-1], np.uint64)
    bit = mix(sets.shingle + np.uint64(23)) % (64 * words[sets.text]).astype(np.uint64)
    np.bitwise_xor.at(out, first[sets.text] + (bit // np.uint64(64)).astype(np.int64), np.uint64(1) << (bit % np.uint64(64)))
    return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(8 * first), pa.py_buffer(out)]).cast(pa.binary())


def sketch_difference(a: np.ndarray, b: np.ndarray) -> int:
    """The bits in which two whole sketches differ, the longer one folded to the length of the other."""
    length = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, length)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def all_sets(texts: pa.Array, size: int):
    """The sets of a column, some texts at a time, with the number of the first."""
    for words in hashed_words(texts, SPACED):
        yield words.first_text, shingle_sets(words, size)
