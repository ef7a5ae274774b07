"""Words of whole Arrow batches as byte ranges, hashed and compared eight bytes at a time.

A word here is a maximal run of bytes of one class, so a text is never decoded
and no Python code runs per word. Hashes are only a guide: ``same_bytes`` settles
whether two words are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from .words import FIRST_BYTES, eight_bytes, padded, text_bytes

# Bytes that search terms consist of: digits, ASCII letters and everything beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# A to Z as a to z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Spans:
    """Words of consecutive texts: where each lies in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def find_spans(data: np.ndarray, inside: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """The runs of bytes marked ``inside``; no run reaches from one text into the next."""
    before, after = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
    before[1:], after[:-2] = inside, inside[1:]
    before[text_offsets] = False
    after[text_offsets[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[:-1]) + 1
    return Spans(padded(data), starts, ends - starts, np.searchsorted(starts, text_offsets))


def find_terms(texts: pa.Array) -> Spans:
    """The search terms of texts, A to Z lower-cased; null texts have none."""
    data, offsets = text_bytes(texts)
    return find_spans(LOWER[data], TERM_BYTES[data], offsets)


def same_bytes(data: np.ndarray, starts: np.ndarray, other: np.ndarray, other_starts: np.ndarray,
               lengths: np.ndarray) -> np.ndarray:
    """Whether each range of ``data`` holds the same bytes as the range of ``other`` beside it."""
    eight, other_eight = eight_bytes(data), eight_bytes(other)
    equal = np.ones(len(starts), dtype=bool)
    left, at, other_at, rest = np.arange(len(starts)), starts, other_starts, lengths
    while len(left):
        same = ((eight[at] ^ other_eight[other_at]) & FIRST_BYTES[np.minimum(rest, 8)]) == 0
        equal[left[~same]] = False
        more = same & (rest > 8)
        left, at, other_at, rest = left[more], at[more] + 8, other_at[more] + 8, rest[more] - 8
    return equal
