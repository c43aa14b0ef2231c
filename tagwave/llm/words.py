"""Words of a text: longest runs of characters other than ASCII white space.

Inside Python tasks, words and word sequences are handled as 64-bit hashes in
numpy arrays, for many documents at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blank, and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly: equal numbers stay equal, others differ."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd base modulo 2^64."""
    known = _powers[kind]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[kind] = known
    return known[:count]


class Rolling:
    """Hashes of any stretch of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _power("up", _BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power("down", pow(_BASE, -1, 1 << 64), len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of several documents, in order."""

    hashes: np.ndarray      #: one per word
    counts: np.ndarray      #: words of each document
    starts: np.ndarray      #: byte at which each word starts, in the document
    ends: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def words_of(texts: list[str], lower: bool = False) -> Words:
    """Cut texts into words; ``lower`` takes A-Z as a-z."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join(encoded) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    counts = np.diff(np.searchsorted(starts, begins))
    shift = np.repeat(begins[:-1], counts)
    return Words(Rolling(data).of(starts, ends), counts, starts - shift, ends - shift)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``length`` words, and of the whole
    document where it has fewer words, but at least one."""
    doc, total = words.doc, len(words.hashes)
    left = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(total)       # words to the document's end
    combined = np.zeros(total, dtype=np.uint64)
    for k in range(min(length, total)):
        follows = np.zeros(total, dtype=np.uint64)
        follows[:total - k] = words.hashes[k:]
        combined += np.where(left > k, mixed(follows + np.uint64(k + 1)), np.uint64(0))
    first = np.arange(total) == np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
    whole = (left >= length) | first
    return doc[whole], mixed(combined[whole])
