"""Vectorised hashing of word n-grams from per-word hashes."""

from collections.abc import Iterable

import numpy as np
import xxhash

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros(1, np.uint64)
    for column in columns:
        combined = combined ^ column
        combined *= _GOLDEN
        combined ^= combined >> np.uint64(32)
    return combined * _MIX
