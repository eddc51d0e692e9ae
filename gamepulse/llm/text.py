"""Words and word shingles, as Spark columns and as hashes inside Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split`` and ``WORD`` agree on that.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_PUNCTUATION = string.punctuation.encode()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words without ASCII punctuation and case."""
    if not text:
        return np.empty(0, np.uint64)
    return hash_words(text.encode("utf-8", "surrogatepass").lower().translate(None, _PUNCTUATION).split())


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    n = len(word_hashes) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ word_hashes[i : i + n]) * _MIX
        mixed ^= mixed >> _SHIFT
    return mixed * _STEP


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(shingle_hashes(hash_words(split_words(text)), size))


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted distinct arrays share."""
    if not len(a) or not len(b):
        return 0
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(long, short)
    at[at == len(long)] = 0
    return int((long[at] == short).sum())
