"""Vectorized word and window hashing over Arrow batches of texts.

A word is a maximal run of bytes other than space and the five ASCII control
characters tab to carriage return; words are taken unchanged. All functions
work on whole batches with numpy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The odd multiplier of the polynomial hash modulo 2**64 over the words of a window.
WORD_BASE = 0xC2B2AE3D27D4EB4F

SEGMENT_BYTES = 1 << 21
SEGMENT_ROWS = 2048

FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so no new collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers_of(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, length: int) -> np.ndarray:
    """``base ** 0 ... base ** (length - 1)`` modulo 2**64."""
    return _powers_of(base, 1 << max(10, int(length).bit_length()))[:length]


def padded(data: np.ndarray) -> np.ndarray:
    """``data`` followed by eight spare bytes, as ``span_hashes`` and ``same_bytes`` need it."""
    return np.concatenate([data, np.zeros(8, dtype=np.uint8)])


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, read as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range."""
    eight = eight_bytes(data)
    hashes = mix(lengths.astype(np.uint64))
    left, at, rest = np.arange(len(starts)), starts, lengths
    while len(left):
        hashes[left] = mix(hashes[left] ^ (eight[at] & FIRST_BYTES[np.minimum(rest, 8)]))
        longer = rest > 8
        left, at, rest = left[longer], at[longer] + 8, rest[longer] - 8
    return hashes


def _range_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every range, independent of its position."""
    inverse = pow(base, -1, 1 << 64)
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _powers(inverse, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of consecutive texts: hashes, byte ranges in ``data``, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the byte offsets of each; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def segments(texts: pa.Array, size: int = SEGMENT_BYTES,
             rows: int = SEGMENT_ROWS) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes and at most ``rows`` texts (one at least) with their first position.

    Working arrays take tens of bytes per byte of text, so this bounds a task's
    memory by the segment or the longest single text, not by the batch.
    """
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def find_words(texts: pa.Array) -> Words:
    """Split texts into words and hash each one."""
    data, text_offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    cuts = text_offsets[1:-1]
    at_start = cuts[cuts < len(data)]
    begins[at_start] = inside[1:-1][at_start]
    at_end = cuts[cuts > 0] - 1
    finishes[at_end] = inside[1:-1][at_end]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = span_hashes(padded(data), starts, ends - starts)
    return Words(hashes, starts, ends, data, np.searchsorted(starts, text_offsets))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words inside one text.

    Returns the position of each window's first word and its hash, in text order.
    """
    lasts = np.repeat(words.offsets[1:], words.counts)
    firsts = np.arange(len(words.hashes))
    firsts = firsts[firsts + width <= lasts]
    return firsts, _range_hashes(words.hashes, WORD_BASE, firsts, firsts + width)
