"""Words of Arrow text columns as 64-bit hashes, found for a whole column at once.

Both word definitions used here are sets of ASCII bytes, so they can be applied to UTF-8 bytes
directly: every byte of a non-ASCII character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds the working memory of a task.
GROUP_BYTES = 2 << 20

_ANY = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACED = (_ANY != 0x20) & ((_ANY < 0x09) | (_ANY > 0x0D))
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = (
    ((_ANY >= 0x30) & (_ANY <= 0x39)) | ((_ANY >= 0x41) & (_ANY <= 0x5A)) | ((_ANY >= 0x61) & (_ANY <= 0x7A)) | (_ANY >= 0x80)
)

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose result bits each depend on all bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
#: A-Z count as a-z.
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """The words of consecutive texts."""

    first_text: int
    starts: np.ndarray  # words before each text, and in all
    hashes: np.ndarray
    begin: np.ndarray  # byte offsets of each word within its text
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; a null counts as an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def hashed_words(texts: pa.Array, kind: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """The words of ``texts``, some texts at a time.

    ``kind`` is SPACED or ALPHANUMERIC; with ``lower``, A-Z are read as a-z. Different words have
    different hashes but for a chance of about 2**-64 for each pair.
    """
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    values = _LOWER_BYTE if lower else _BYTE
    first = 0
    powers = inverses = np.empty(0, np.uint64)
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        inside = kind[part]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        inner = edges[1:-1]
        inner = inner[(inner > 0) & (inner < len(part))]
        opens[inner] = inside[inner]
        closes[inner - 1] = inside[inner - 1]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if len(powers) < len(part):
            powers, inverses = _powers(_FACTOR, len(part)), _powers(_INVERSE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * inverses[begin])
        starts = np.searchsorted(begin, edges, "left")
        base = np.repeat(edges[:-1], np.diff(starts))
        yield Words(first, starts, hashes, begin - base, end - base)
        first = last


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and, for each, whether it lies within one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_FACTOR) + words.hashes[k : k + n]
    text = words.text_of_word
    return mix(out + np.uint64(size)), text[:n] == text[size - 1 :]
